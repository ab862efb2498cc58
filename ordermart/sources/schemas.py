"""Required columns and Spark types for each source table."""

COLUMNS: dict[str, dict[str, str]] = {
    "order_line": {
        "order_line_id": "bigint",
        "order_id": "bigint",
        "portfolio_product_id": "bigint",
        "agent_id": "string",
        "created": "timestamp_ntz",
        "effective_date": "timestamp_ntz",
        "line_type": "string",
        "status_code": "string",
        "status_changed": "timestamp_ntz",
        "action_code": "string",
        "sale_type": "string",
        "salespeed": "string",
        "interest_source": "string",
        "service_instance_id": "string",
        "retailproofofpurchaseid": "bigint",
        "fulfilmentitemid": "bigint",
        "bundle_id": "bigint",
        "logically_deleted": "int",
        "loaded_at": "timestamp_ntz",
    },
    "portfolio_product": {
        "portfolio_product_id": "bigint",
        "portfolio_id": "bigint",
        "subscription_id": "bigint",
        "catalogue_id": "string",
        "logically_deleted": "int",
    },
    "product_dim": {
        "product_sk": "bigint",
        "catalogue_id": "string",
        "prod_desc": "string",
        "product_type": "string",
    },
    "action_map": {
        "action_code": "string",
        "sale_type": "string",
        "action_type": "string",
        "action_sale_type": "string",
        "priority": "bigint",
    },
    "price_unit_link": {
        "portfolio_product_id": "bigint",
        "price_unit_id": "bigint",
    },
    "price_unit": {
        "price_unit_id": "bigint",
        "created": "timestamp_ntz",
        "reference_id": "string",
    },
    "subscriptions": {
        "subscription_id": "bigint",
        "technology_code": "string",
        "created": "timestamp_ntz",
        "logically_deleted": "int",
    },
    "line_detail": {
        "detail_id": "bigint",
        "detail_kind": "string",
        "retailer_id": "string",
        "fulfilmentitemid": "bigint",
        "order_type": "string",
        "logically_deleted": "int",
    },
    "code_lookup": {
        "applies_to": "string",
        "code_value": "string",
        "code_desc": "string",
    },
    "service_instance": {
        "service_instance_id": "string",
        "parent_id": "string",
        "logically_deleted": "int",
    },
    "billing_account": {
        "billing_account_id": "bigint",
        "account_number": "string",
        "service_instance_id": "string",
        "portfolio_id": "bigint",
        "created": "timestamp_ntz",
        "last_update": "timestamp_ntz",
        "currency_code": "string",
        "customer_type_code": "string",
        "customer_sub_type_code": "string",
        "logically_deleted": "int",
    },
    "customer_account": {
        "src_system_id": "bigint",
        "office": "string",
        "account_number": "string",
        "front_src_system_id": "bigint",
        "account_category": "string",
    },
}

# Lookup tables that also have a next-day snapshot, named <table>_next.
SNAPSHOT_TABLES = ("portfolio_product", "service_instance", "billing_account")

# Tables not required for staging, loaded only by the jobs that request them.
OPTIONAL_COLUMNS: dict[str, dict[str, str]] = {
    **{f"{table}_next": COLUMNS[table] for table in SNAPSHOT_TABLES},
    "legacy_sales_report": {
        "report_row_id": "bigint",
        "report_date": "date",
        "branch_code": "string",
        "technology_code": "string",
        "sales": "bigint",
    },
}

ALL_COLUMNS = COLUMNS | OPTIONAL_COLUMNS

# Optional partition column for stored order lines: the date part of the created timestamp.
CREATED_DATE = "created_date"


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for batch and streaming readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in ALL_COLUMNS[table].items())
