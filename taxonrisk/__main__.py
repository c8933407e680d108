from taxonrisk.cli import main

main()
