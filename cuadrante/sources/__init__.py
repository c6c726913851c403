"""Reading and writing tables, datasets, models and run logs."""

from cuadrante.sources.tables import load_table, TABLES

__all__ = [
    "load_table", "TABLES",
    
    
]
