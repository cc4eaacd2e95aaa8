"""Reading the shop tables and writing tables atomically."""

from marketlake.sources.tables import Shop, read_shop, read_table
