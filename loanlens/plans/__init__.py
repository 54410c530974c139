"""Jobs: end-to-end runs over a folder of tables, one function per report or load."""
