from aerolens.cli import main

main()
