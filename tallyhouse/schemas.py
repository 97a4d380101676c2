"""Column names, keys and declared schemas shared by all jobs.

Business columns keep the Portuguese names used in the source sheets and the dashboard; see the
README for a glossary.
"""

RETENTION_MONTHS = 12

# Quantities have three decimal places, so values within this tolerance are considered equal.
QUANTITY_TOLERANCE = 0.0005

# Sheet size limits of spreadsheet applications.
SHEET_MAX_ROWS = 1_048_576
SHEET_MAX_COLUMNS = 16_384
ONLINE_SHEET_MAX_CELLS = 10_000_000

ROW_ID = ("file_id", "row_idx")
CODE_COLUMNS = ("almox", "endereco", "item_id", "lote", "id")
NUMBER_COLUMNS = ("qtd_wms", "qtd_fisico", "qtd_dif", "qtd_erp", "valor_dif")

# Count sheets: physical stock at a location compared with the warehouse system (WMS) quantity.
COUNT_COLUMNS = (
    "almox",
    "endereco",
    "item_id",
    "descricao",
    "qtd_wms",
    "qtd_fisico",
    "qtd_dif",
    "lote",
    "situacao",
    "colaborador",
    "data_contagem",
)
COUNT_QUANTITIES = ("qtd_wms", "qtd_fisico", "qtd_dif")
SLOT_KEY = ("almox", "endereco", "item_id", "lote")
COUNT_ORDER = ("data_contagem", *ROW_ID)

# Reconciliation sheets: ERP stock compared with WMS stock.
RECON_COLUMNS = (
    "id",
    "item_id",
    "descricao",
    "status",
    "qtd_erp",
    "qtd_wms",
    "qtd_dif",
    "valor_dif",
    "motivo",
)
RECON_QUANTITIES = ("qtd_erp", "qtd_wms", "qtd_dif")
RECON_NUMBERS = (*RECON_QUANTITIES, "valor_dif")
DELIVERY_ORDER = ("modified_at", *ROW_ID)

# Rolling base table: reconciliation rows with their inventory date, store and ingestion timestamp.
BASE_COLUMNS = ("dt_inventario", *RECON_COLUMNS, "loja", "ingestion_ts")
BASE_KEY = ("dt_inventario", "id", "loja", "item_id")


def text_schema(columns: tuple[str, ...]) -> str:
    """Build the DDL schema for sheet records with the given columns typed as strings."""
    return ", ".join(
        ["file_id bigint", "row_idx bigint", *(f"{name} string" for name in columns)]
    )


LISTING_SCHEMA = (
    "file_id bigint, folder string, file_name string, mime_type string, trashed boolean, "
    "modified_at timestamp_ntz"
)
CONTENT_SCHEMA = "file_id bigint, content binary"
GRID_SCHEMA = "file_id bigint, row_idx bigint, cells array<string>"
COUNT_LINES_SCHEMA = text_schema(COUNT_COLUMNS)
ONLINE_HEADINGS_SCHEMA = COUNT_LINES_SCHEMA.replace("row_idx bigint, ", "")
RECON_LINES_SCHEMA = text_schema(RECON_COLUMNS)
HISTORY_SCHEMA = (
    "line_no bigint, dt_inventario date, id string, item_id string, descricao string, "
    "status string, qtd_erp double, qtd_wms double, qtd_dif double, valor_dif double, "
    "motivo string, loja string, ingestion_ts timestamp_ntz"
)
