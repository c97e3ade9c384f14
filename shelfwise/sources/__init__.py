"""Reading the ERP extracts and writing report tables."""
