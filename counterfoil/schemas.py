"""Schemas and key columns for the ledger and portal feeds and their related tables."""

LEDGER = "ledger"
PORTAL = "portal"
FEEDS = (LEDGER, PORTAL)

# Staging table columns, all strings, in the order they appear in the export files.
PORTAL_FIELDS = ("gstin", "number", "date", "value")
LEDGER_FIELDS = (
    "date",
    "particulars",
    "supplier",
    "invoice_number",
    "gstin",
    "value",
    "gross_total",
)

# Placeholders that staging substitutes for empty fields.
EMPTY_PORTAL_FIELD = ""
EMPTY_LEDGER_CELL = "None"

# Two invoices are match candidates only if all of these columns are equal.
BLOCKING_KEYS = ("gstin", "invoice_date", "total")

# Composite key of an invoice version. Amending the date or total creates a new version.
INVOICE_VERSION_KEYS = ("gstin", "number", "invoice_date", "total")

# Input table schemas. Reading with an explicit schema avoids a schema inference pass.
TABLE_SCHEMAS = {
    "portal_lines": (
        "line_id bigint, gstin string, number string, invoice_type string, date string, value string, "
        "rate string, taxable_value string, tax_amount string, received_at timestamp"
    ),
    "ledger_entries": (
        "entry_id bigint, date string, particulars string, supplier string, invoice_number string, "
        "gstin string, value string, gross_total string, received_at timestamp"
    ),
    "ledger_corrections": (
        "change_id bigint, entry_id bigint, change_type string, date string, particulars string, "
        "supplier string, invoice_number string, gstin string, value string, gross_total string, "
        "changed_at timestamp"
    ),
    "pair_reviews": "review_id bigint, entry_id bigint, line_id bigint, same_invoice boolean, reviewed_at timestamp",
    "portal_note_refs": "line_id bigint, original_number string",
    "payments": "payment_id bigint, entry_id bigint, paid_at timestamp, amount string",
    "portal_files": "file_path string, modified_at timestamp, content binary",
    "ledger_files": "file_path string, modified_at timestamp, content binary",
}
