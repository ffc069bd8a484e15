from routepulse.cli import main

main()
