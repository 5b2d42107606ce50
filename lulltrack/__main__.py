from lulltrack.cli import main

main()
