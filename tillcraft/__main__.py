from tillcraft.cli import main

main()
