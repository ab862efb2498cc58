"""Column names of the six staging tables, in the order that downstream consumers expect."""

BASE_LINE_COLUMNS = (
    "order_id",
    "order_line_id",
    "portfolio_id",
    "agent_id",
    "olp_created_dt",
    "systemfix_flag",
    "salespeed",
    "interest_source",
    "subscription_id",
    "prod_desc",
    "product_sk",
    "cat_prod_type_desc",
    "bol_action_type",
    "bol_action_sale_type",
    "saletyperanking",
    "rownum",
    "rownum2",
    "service_instance_id",
    "retailproofofpurchaseid",
    "fulfilmentitemid",
    "ol_action",
    "ol_created",
    "ol_bundle_id",
    "portfolio_product_id",
)

ENRICHED_LINE_COLUMNS = (
    "order_id",
    "order_line_id",
    "portfolio_id",
    "agent_id",
    "olp_created_dt",
    "systemfix_flag",
    "rpop_retailer_id",
    "salespeed",
    "interest_source",
    "technology_code",
    "subscription_id",
    "prod_desc",
    "product_sk",
    "cat_prod_type_desc",
    "bol_action_type",
    "bol_action_sale_type",
    "saletyperanking",
    "rownum",
    "rownum2",
    "service_instance_id",
    "telephony_order_type",
    "bol_add_sub_flag",
    "bundle_id",
)

MART_LINE_COLUMNS = (
    "order_id",
    "order_line_id",
    "portfolio_id",
    "agent_id",
    "olp_created_dt",
    "systemfix_flag",
    "rpop_retailer_id",
    "salespeed",
    "interest_source",
    "technology_code",
    "subscription_id",
    "prod_desc",
    "product_sk",
    "cat_prod_type_desc",
    "bol_action_type",
    "bol_action_sale_type",
    "saletyperanking",
    "rownum",
    "rownum2",
    "telephony_order_type",
    "billing_account_id",
    "account_number",
    "account_created_date",
    "account_currency_code",
    "account_type_code",
    "account_sub_type_code",
    "bol_add_sub_flag",
    "bundle_id",
)

# Staging tables in build order.
STAGE_COLUMNS: dict[str, tuple[str, ...]] = {
    "base_lines": BASE_LINE_COLUMNS,
    "unit_candidates": ("order_line_id", "id", "created", "cat_prod_id"),
    "latest_unit": ("order_line_id", "cat_prod_id"),
    "enriched_lines": ENRICHED_LINE_COLUMNS,
    "billed_lines": MART_LINE_COLUMNS,
    "repaired_lines": MART_LINE_COLUMNS,
}

RANK_COLUMNS = ("rownum", "rownum2")
# Base line columns before ranking, and the columns added by the billing stage.
VALID_LINE_COLUMNS = tuple(
    column for column in BASE_LINE_COLUMNS if column not in RANK_COLUMNS
)
ACCOUNT_COLUMNS = tuple(
    column for column in MART_LINE_COLUMNS if column not in ENRICHED_LINE_COLUMNS
)
