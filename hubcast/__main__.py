from hubcast.cli import main

main()
