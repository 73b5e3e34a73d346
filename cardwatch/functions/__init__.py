"""Column builders for the row-level rules: flags, bands, reasons, routing, rounding."""
