"""Reading and writing: table dumps, topics, the sales table, text files."""
