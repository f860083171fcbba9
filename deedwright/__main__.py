from deedwright.cli import main

main()
