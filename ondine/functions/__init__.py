"""Column expressions (JSON keys, times, station rules, themes, text, geo)."""
