"""Writers for Parquet tables, keyed stores, the text archive and topics."""
