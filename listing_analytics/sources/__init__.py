"""Reading the listing tables with their declared types, and saving reports."""
