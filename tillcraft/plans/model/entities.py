"""Analyst-facing entities: table projections with readable column names, trimmed labels and no profit or loss columns.

Key columns have the same name in every entity, so join keys can be inferred by name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.joins import lookup
from tillcraft.sources.world import World


@dataclass(frozen=True)
class Entity:
    """A projection of a table. ``key`` is the column other entities reference; ``unnest`` is an array column to explode."""

    table: str
    columns: str
    key: str | None = None
    where: str = "true"
    unnest: str | None = None

    @property
    def expressions(self) -> list[str]:
        """The select expressions parsed from the semicolon-separated ``columns``."""
        return [expression.strip() for expression in self.columns.split(";")]

    @property
    def attributes(self) -> list[str]:
        """The names of the entity's columns."""
        return [expression.split()[-1] for expression in self.expressions]


ENTITIES = {
    "sale": Entity(
        "sales_fact",
        """channel; order_number sale_number; item_sk; customer_sk; sold_date_sk date_sk; store_sk; warehouse_sk;
        promo_sk; bill_state; quantity; ext_sales_price amount""",
    ),
    "sale_return": Entity(
        "returns_fact",
        """channel; order_number sale_number; item_sk; customer_sk; returned_date_sk date_sk; store_sk; warehouse_sk;
        reason_sk; return_quantity quantity; return_amt amount""",
    ),
    "snapshot": Entity(
        "inventory",
        "inv_date_sk date_sk; inv_item_sk item_sk; inv_warehouse_sk warehouse_sk; inv_quantity_on_hand on_hand",
    ),
    "calendar_day": Entity(
        "date_dim",
        "d_date_sk date_sk; d_date day; d_week_seq week; d_moy month; quarter(d_date) quarter; d_year year",
        key="date_sk",
    ),
    "item": Entity(
        "item_dim",
        """i_item_sk item_sk; rtrim(i_item_id) item_id; rtrim(i_product_name) product_name; rtrim(i_brand) brand;
        rtrim(i_manufact) manufacturer; rtrim(i_class) item_class; rtrim(i_category) category; rtrim(i_size) size;
        rtrim(i_container) container""",
        key="item_sk",
    ),
    "customer": Entity(
        "customer_dim",
        """c_customer_sk customer_sk; c_customer_id customer_id; c_birth_year birth_year; ca_city city;
        rtrim(ca_state) customer_state; rtrim(hd_buy_potential) buy_potential; ib_lower_bound income_from;
        ib_upper_bound income_to""",
        key="customer_sk",
    ),
    "store": Entity(
        "master_data",
        "sk store_sk; code store_code; name store; state store_state",
        "store_sk",
        "kind = 'store'",
    ),
    "warehouse": Entity(
        "master_data",
        "sk warehouse_sk; name warehouse",
        "warehouse_sk",
        "kind = 'warehouse'",
    ),
    "reason": Entity(
        "master_data",
        "sk reason_sk; rtrim(name) reason",
        "reason_sk",
        "kind = 'reason'",
    ),
    "outage": Entity(
        "master_data",
        "parent_sk warehouse_sk; valid_from; valid_to; name cause",
        where="kind = 'outage'",
    ),
    "list_price": Entity(
        "item_dim",
        "i_item_sk item_sk; channel; valid_from; valid_to; price",
        unnest="list_prices",
    ),
    "agreed_price": Entity(
        "customer_dim",
        "c_customer_sk customer_sk; item_sk; valid_from; valid_to; price",
        unnest="agreed_prices",
    ),
    "order_header": Entity(
        "sales_order",
        """so_order_number order_number; so_channel channel; so_customer_sk customer_sk; so_placed_date placed;
        so_delivered_date delivered; so_warehouse_sk warehouse_sk; so_value order_value; so_state order_state;
        so_held_for held_for""",
        key="order_number",
    ),
    "order_line": Entity(
        "sales_line",
        """sl_order_number order_number; sl_line_no line_no; sl_item_sk item_sk; sl_warehouse_sk warehouse_sk;
        sl_sold_date sold; sl_quantity quantity; sl_unit_price unit_price; sl_ext_sales_price amount""",
    ),
    "invoice": Entity(
        "sales_order",
        """inv_invoice_id invoice_id; so_order_number order_number; so_customer_sk customer_sk; inv_issued issued;
        inv_due due; inv_amount invoiced; inv_paid paid; inv_status invoice_status""",
        where="inv_invoice_id IS NOT NULL",
    ),
    "return_line": Entity(
        "return_request_line",
        """rl_line_id line_id; rl_request_number request_number; rr_order_number order_number;
        rr_requested_date requested; rl_customer_sk customer_sk; rl_item_sk item_sk; rl_quantity quantity;
        CAST(rl_quantity * rl_unit_price AS decimal(22,2)) amount; rl_reason return_reason; rl_state line_state;
        rl_way way""",
        key="line_id",
    ),
    "receipt": Entity(
        "return_request_line",
        "receipt_id; rl_line_id line_id; received_date received; quantity received_quantity; condition",
        unnest="receipts",
    ),
    "credit_note": Entity(
        "return_request_line",
        "cn_credit_note_id credit_note_id; rl_line_id line_id; cn_issued_date credited",
        where="cn_credit_note_id IS NOT NULL",
    ),
    "refund": Entity(
        "return_request_line",
        "rp_payment_id payment_id; rl_line_id line_id; rp_paid_date refunded; rp_amount refund_amount",
        where="rp_payment_id IS NOT NULL",
    ),
    "replacement": Entity(
        "return_request_line",
        "rs_shipment_id shipment_id; rl_line_id line_id; rs_shipped_date shipped",
        where="rs_shipment_id IS NOT NULL",
    ),
}


def load_entity(world: World, name: str) -> DataFrame:
    """Load the named entity as a DataFrame."""
    entity = ENTITIES[name]
    df = world[entity.table].where(entity.where)
    if entity.unnest:
        df = df.select("*", F.inline(entity.unnest))
    return df.selectExpr(*entity.expressions)


def create_entity_views(world: World) -> None:
    """Register each entity whose source table exists in ``world`` as a temp view named after the entity."""
    for name, entity in ENTITIES.items():
        if entity.table in world:
            load_entity(world, name).createOrReplaceTempView(name)


def join_related(
    world: World, base_entity: str, join_path: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an entity to the related entities in ``join_path``, in order.

    Each join follows a many-to-one relationship if there is one, otherwise a one-to-many relationship, which yields
    one row per child. When column names collide, the left side's column is kept.
    """
    df, entity_keys = load_entity(world, base_entity), [ENTITIES[base_entity].key]
    for name in join_path:
        related = ENTITIES[name]
        join_keys = [
            key
            for key in (related.key, *entity_keys)
            if key in df.columns and key in related.attributes
        ]
        if not join_keys:
            raise ValueError(
                f"{name} is not related to {base_entity} or to the entities before it"
            )
        new_columns = [
            column for column in related.attributes if column not in df.columns
        ]
        related_df = load_entity(world, name).select(join_keys[0], *new_columns)
        if related.table in ("date_dim", "master_data"):
            related_df = world.broadcast_if_small(related_df, related.table)
        df = lookup(df, related_df, join_keys[0], how)
        entity_keys.insert(0, related.key)
    return df


def scope_to_warehouses(world: World, warehouses: Sequence[int]) -> World:
    """Return ``world`` with sales and inventory filtered to the given warehouses.

    Store sales and all returns are retained. This is a filter for reports, not a security boundary.
    """
    in_scope = (F.col("channel") == "store") | F.col("warehouse_sk").isin(
        list(warehouses)
    )
    return world.with_tables(
        sales_fact=world["sales_fact"].where(in_scope),
        inventory=world["inventory"].where(
            F.col("inv_warehouse_sk").isin(list(warehouses))
        ),
    )
