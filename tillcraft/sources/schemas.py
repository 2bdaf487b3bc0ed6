"""Table schemas for a world. They are declared rather than inferred, so schema drift in an export fails on read."""

SCHEMAS = {
    "sales_fact": """
        order_number bigint, item_sk bigint, channel string, sold_date_sk bigint, delivered_date_sk bigint,
        customer_sk bigint, bill_state string, store_sk bigint, warehouse_sk bigint, promo_sk bigint,
        quantity int, ext_sales_price decimal(12,2), net_profit decimal(12,2)""",
    "returns_fact": """
        order_number bigint, item_sk bigint, channel string, returned_date_sk bigint, customer_sk bigint,
        store_sk bigint, warehouse_sk bigint, reason_sk bigint, return_quantity int,
        return_amt decimal(12,2), net_loss decimal(12,2)""",
    "inventory": "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand int",
    "date_dim": """
        d_date_sk bigint, d_date date, d_year int, d_moy int, d_week_seq int, d_qoy int, d_quarter_name string,
        d_dow int, d_day_name string, d_weekend string, d_holiday string""",
    "item_dim": """
        i_item_sk bigint, i_item_id string, i_product_name string, i_brand string, i_class string,
        i_category string, i_manufact string, i_size string, i_container string, i_current_price decimal(12,2),
        list_prices array<struct<channel: string, valid_from: date, valid_to: date, price: decimal(12,2)>>""",
    "customer_dim": """
        c_customer_sk bigint, c_customer_id string, c_birth_year int, c_center_sk bigint, ca_city string,
        ca_state string, ca_zip string, hd_buy_potential string, ib_lower_bound int, ib_upper_bound int,
        agreed_prices array<struct<item_sk: bigint, valid_from: date, valid_to: date, price: decimal(12,2)>>""",
    "master_data": """
        kind string, sk bigint, code string, name string, name_cs string, parent_sk bigint, state string,
        zip_prefix string, valid_from date, valid_to date, hero boolean, period_minutes int""",
    "sales_order": """
        so_order_number bigint, so_channel string, so_customer_sk bigint, so_placed_date date,
        so_delivered_date date, so_warehouse_sk bigint, so_value decimal(12,2), so_state string,
        so_held_for string, inv_invoice_id bigint, inv_issued date, inv_due date, inv_amount decimal(12,2),
        inv_paid decimal(12,2), inv_status string""",
    "sales_line": """
        sl_order_number bigint, sl_line_no bigint, sl_item_sk bigint, sl_quantity int, sl_unit_price decimal(12,2),
        sl_ext_sales_price decimal(12,2), sl_warehouse_sk bigint, sl_sold_date date, sl_customer_sk bigint,
        sl_channel string""",
    "return_request_line": """
        rl_line_id bigint, rl_request_number bigint, rl_line_no int, rr_order_number bigint,
        rr_requested_date date, rl_customer_sk bigint, rl_item_sk bigint, rl_quantity int,
        rl_unit_price decimal(12,2), rl_reason string, rl_requested_resolution string,
        rl_requested_variant_sk bigint, rl_state string, rl_way string,
        receipts array<struct<receipt_id: bigint, received_date: date, quantity: int, condition: string>>,
        cn_credit_note_id bigint, cn_issued_date date, rp_payment_id bigint, rp_paid_date date,
        rp_amount decimal(12,2), rs_shipment_id bigint, rs_shipped_date date""",
    "run_ledger": """
        entry_id bigint, entry_type string, run_id bigint, recipe string, as_of timestamp, written_at timestamp,
        subject string, route string, reason string, kind string, due date, state string, deployment string""",
    "event_feed": "feed_id bigint, seq bigint, kind string, event_at string, payload string",
    "task_reply": """
        reply_id bigint, task string, order_number bigint, line_id bigint, replied_at timestamp, choice string,
        replied_by string""",
}

# A return has the same key as its original sale line.
SALE_KEY = ("channel", "order_number", "item_sk")
STOCK_KEY = ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk")

# The key, date, quantity and amount columns of each fact table.
FACT_KEY = {"sales_fact": SALE_KEY, "returns_fact": SALE_KEY, "inventory": STOCK_KEY}
FACT_DATE_COLUMN = {
    "sales_fact": "sold_date_sk",
    "returns_fact": "returned_date_sk",
    "inventory": "inv_date_sk",
}
FACT_QUANTITY_COLUMN = {
    "sales_fact": "quantity",
    "returns_fact": "return_quantity",
    "inventory": "inv_quantity_on_hand",
}
FACT_AMOUNT_COLUMN = {"sales_fact": "ext_sales_price", "returns_fact": "return_amt"}

FACT_TABLES = tuple(FACT_DATE_COLUMN)
STAR_TABLES = (*FACT_TABLES, "date_dim", "item_dim", "customer_dim", "master_data")

# Partition column for fact tables partitioned by year. It belongs to the storage layout, not the logical schema.
PERIOD_COLUMN = "period_year"


def get_date_key_columns(columns: list[str]) -> list[str]:
    """Return the columns that reference the date dimension."""
    return [name for name in columns if name.endswith("_date_sk")]
