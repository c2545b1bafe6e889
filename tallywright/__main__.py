from tallywright.cli import main

main()
