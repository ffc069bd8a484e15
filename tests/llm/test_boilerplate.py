import random
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq

from routepulse.llm.boilerplate import (
    remove_boilerplate_preserving_content,
    remove_boilerplate,
    find_boilerplate_lines,
)
from routepulse.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)
from tests.helpers import settings, collect_sorted_tuples
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    make_documents,
    make_duplicate_documents,
    add_conflicting_columns,
)


def test_stored_documents_match_reference_sql(spark, data):
    with duckdb.connect() as db:
        db.register("documents", pq.read_table(f"{data}/documents.parquet"))
        expected = sorted(db.sql(TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall())
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(texts_without_boilerplate(spark, data)) == expected


def test_random_documents_match_set_based_reference(spark):
    rng = random.Random(0)
    sites_by_line = defaultdict(set)

    def random_line() -> str:
        prefix = rng.choice(["", " ", "\t"])
        suffix = rng.choice(["", "\r"])
        return prefix + "x" * int(rng.expovariate(0.03)) + suffix

    records = [
        (n, [random_line() for _ in range(1 + n % 6)], f"site {n % 17}")
        for n in range(300)
    ]
    for _, lines, site in records:
        for stripped in filter(None, map(str.strip, lines)):
            sites_by_line[stripped].add(site)
    assert {4, 5, 6} < set(map(len, sites_by_line.values()))
    expected = [
        (n, "\n".join(x for x in lines if len(sites_by_line[x.strip()]) < 5))
        for n, lines, _ in records
    ]
    docs = make_documents(
        spark, [(n, "\n".join(lines), site) for n, lines, site in records]
    )
    assert collect_sorted_tuples(remove_boilerplate(docs), "doc_id", "text") == expected


def test_preserves_one_full_copy_of_all_boilerplate_text(spark):
    quoting_rows = [(n, f"one\ntwo\ncomment {n}", f"site {n}") for n in range(5)]
    docs = make_documents(
        spark, [*quoting_rows, (8, "one\n\ntwo", "a"), (7, "one\n\ntwo", "b")]
    )
    expected = [(n, f"comment {n}") for n in range(5)] + [(7, "one\n\ntwo")]
    assert (
        collect_sorted_tuples(
            remove_boilerplate_preserving_content(docs), "doc_id", "text"
        )
        == expected
    )


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    lines = spark.range(1, 600).selectExpr(
        "id AS line_hash",
        "explode(sequence(1000 * id, 1000 * id + id - 1)) AS site_hash",
    )
    actual = collect_sorted_tuples(
        find_boilerplate_lines(lines.union(lines), min_sites=200, sketch_bits=6)
    )
    assert [line_hash for line_hash, _, _ in actual] == list(range(200, 600))
    assert all(
        line_hash == site_count
        for line_hash, site_count, is_exact in actual
        if is_exact
    )
    assert any(
        line_hash != site_count
        for line_hash, site_count, is_exact in actual
        if not is_exact
    )


def test_removes_only_lines_shared_by_min_sites(spark):
    long_text = "\n".join(f"line {n}\nCookies!" for n in range(30_000))
    edge_cases = [
        (1, "Cookies!\n\nmine\n\tCookies! \r\n", "a"),
        (1, "Cookies!\n\nmine\n\tCookies! \r\n", "a"),
        (1, "mine\nCookies!", "a"),
        (2, "mine\n\ncookies!\nCookies!", "b"),
        (None, "Cookies!", None),
        (None, "\nother", None),
        (3, None, "c"),
        (4, "", "c"),
        (5, long_text, "a"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, edge_cases), "n_removed", "removed", "site_hash"
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "n_lines"]
    assert collect_sorted_tuples(
        cleaned, "doc_id", "text", "n_lines", "n_removed", "removed"
    ) == [
        (1, "\nmine\n", 5, 2, "theirs"),
        (1, "\nmine\n", 5, 2, "theirs"),
        (1, "mine", 2, 1, "theirs"),
        (2, "mine\n\ncookies!", 4, 1, "theirs"),
        (3, None, 0, 0, "theirs"),
        (4, "", 1, 0, "theirs"),
        (5, long_text.replace("\nCookies!", ""), 60_000, 30_000, "theirs"),
        (None, "", 1, 1, "theirs"),
        (None, "\nother", 2, 0, "theirs"),
    ]


def test_heavily_duplicated_row_uses_skew_join(spark, capsys):
    docs = make_duplicate_documents(spark, "mine\nCookies!", 40_000).union(
        make_documents(spark, [(1, "Cookies!", "a")])
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        text_counts = remove_boilerplate(docs, min_sites=2).groupBy("text").count()
        assert dict(text_counts.collect()) == {"mine": 40_000, "": 1}
        text_counts.explain()
    assert "skew=true" in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).count() == 0
