"""Operators that turn a raw corpus into training data for language models.

Each module defines one DataFrame-to-DataFrame operator and documents how it handles nulls, empty
texts, ties and duplicate rows. For every operator, empty input produces empty output, extra
columns are allowed, and an added column overwrites any existing column of the same name.
`queries` applies each operator to stored tables.
"""
