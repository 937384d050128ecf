from impactlens.cli import main

main()
