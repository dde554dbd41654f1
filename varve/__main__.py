from varve.cli import main

main()
