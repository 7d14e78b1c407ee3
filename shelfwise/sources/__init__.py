"""Reading the store tables: declared schemas, table loading, request decoding
and the relational-database import."""
