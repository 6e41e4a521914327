from threadmood.cli import main

main()
