from newsloom.llm.cli import main

main()
