"""Writers that export tables as delimited text."""
