from scanward.cli import main

main()
