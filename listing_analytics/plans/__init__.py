"""The reports, each a function from ``ListingTables`` (and parameters) to a DataFrame."""
