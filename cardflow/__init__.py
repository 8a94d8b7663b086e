"""Card-transaction analytics on Spark: decode, enrich, archive and roll up."""
