from maltmatch.cli import main

main()
