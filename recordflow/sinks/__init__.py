"""Writers: text, console, topics, search indexes, dated archives, merges."""
