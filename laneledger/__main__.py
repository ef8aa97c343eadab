from laneledger.cli import main

main()
