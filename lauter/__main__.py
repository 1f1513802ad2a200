from lauter.cli import main

main()
