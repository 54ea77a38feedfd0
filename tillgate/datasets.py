"""Dataset schemas and metadata, shared by the readers, cleaning steps and validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

TEXT = "string"
INTEGER = "bigint"
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Dataset:
    """Definition of a source table. Undeclared columns are allowed and pass through as strings.

    Attributes:
        columns: known columns and their source types; timestamps arrive as strings.
        required: columns that a file must have.
        key: primary key columns. Uniqueness is not enforced.
        ids: columns that hold 32-digit hex identifiers.
        times: columns that hold shop timestamps.
        essential: columns that must be populated for a row to be usable.
        state: the column that holds a state code.
        email: the column that holds an email address.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    key: tuple[str, ...]
    ids: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    essential: tuple[str, ...] = ()
    state: str | None = None
    email: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def amounts(self) -> tuple[str, ...]:
        return tuple(
            name for name, data_type in self.columns.items() if data_type == MONEY
        )

    def missing_from(self, header: Iterable[str]) -> list[str]:
        """Return the required columns missing from ``header``, in declaration order. Names must match exactly."""
        present = set(header)
        return [name for name in self.required if name not in present]


# Timestamp columns in the shop dumps.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
SHIPPING_LIMIT = "shipping_limit_date"

ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
)

# Schema and required columns of each dump.
CUSTOMERS = Dataset(
    name="customers",
    columns={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    required=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    key=("customer_id",),
    ids=("customer_id", "customer_unique_id"),
    state="customer_state",
)

ORDERS = Dataset(
    name="orders",
    columns={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TEXT),
    },
    required=("order_id", "customer_id", "order_status", PURCHASED_AT),
    key=("order_id",),
    ids=("order_id", "customer_id"),
    times=ORDER_TIMESTAMP_COLUMNS,
    essential=("order_status", PURCHASED_AT),
)

ITEMS = Dataset(
    name="items",
    columns={
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        SHIPPING_LIMIT: TEXT,
        "price": MONEY,
        "freight_value": MONEY,
    },
    required=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    key=("order_id", "order_item_id"),
    ids=("order_id", "product_id", "seller_id"),
    times=(SHIPPING_LIMIT,),
)

PAYMENTS = Dataset(
    name="payments",
    columns={
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
    required=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    key=("order_id", "payment_sequential"),
    ids=("order_id",),
)

CONTACTS = Dataset(
    name="contacts",
    columns={"customer_id": TEXT, "name": TEXT, "email": TEXT, "city": TEXT},
    required=("customer_id", "name", "email", "city"),
    key=("customer_id",),
    email="email",
)

SHOP_DATASETS = {
    dataset.name: dataset for dataset in (CUSTOMERS, ORDERS, ITEMS, PAYMENTS)
}
DATASETS = {**SHOP_DATASETS, CONTACTS.name: CONTACTS}

ORDER_UPDATE_SCHEMA = (
    f"update_id bigint, batch_id bigint, exported_at timestamp, {ORDERS.schema}"
)
RESPONSE_SCHEMA = "response_id bigint, status int, body string, received_at timestamp"
UPLOAD_SCHEMA = "file_id bigint, load_id bigint, dataset string, file_name string, uploaded_at timestamp, csv_text string"
SCORER_REPLY_SCHEMA = (
    "reply_id bigint, load_id bigint, dataset string, chunk_no int, replied_at timestamp, "
    "outcome string, reply_text string, error_text string"
)
TASK_RUN_SCHEMA = (
    "attempt_id bigint, dag_id string, task_id string, execution_date timestamp, ended_at timestamp, "
    "task_state string, error_text string"
)
STATE_SCHEMA = "state_code string, state_name string, latitude double, longitude double"
