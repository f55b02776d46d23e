"""Writers: daily CSV and workbook splits, table exports and day shards."""
