"""Input table schemas: column names, types and CSV headers."""

from dataclasses import dataclass
from typing import NamedTuple

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(18,2)"


class Field(NamedTuple):
    """A column's name, Spark type and CSV header name (None if the column is not in the CSV files)."""

    name: str
    kind: str
    header: str | None = None


@dataclass(frozen=True)
class Dataset:
    """An input dataset, with the names of its Parquet ``table``, CSV ``export`` and ``loaded`` warehouse table."""

    table: str
    export: str | None
    loaded: str
    fields: tuple[Field, ...]
    # Whether the export's header names may have surrounding whitespace. This is never allowed in uploads.
    has_padded_header: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.kind}" for field in self.fields)

    @property
    def csv_fields(self) -> list[Field]:
        return [field for field in self.fields if field.header]

    @property
    def headers(self) -> list[str]:
        """The required CSV header names for this dataset."""
        return [field.header for field in self.csv_fields]


SALES = Dataset(
    table="raw_sales",
    export="sales",
    loaded="sales",
    fields=(
        Field("inventory_id", "string", "InventoryId"),
        Field("store_number", "bigint", "Store"),
        Field("brand", "bigint", "Brand"),
        Field("description", "string", "Description"),
        Field("size", "string", "Size"),
        Field("sales_quantity", "bigint", "SalesQuantity"),
        Field("sales_dollars", AMOUNT_TYPE, "SalesDollars"),
        Field("sales_price", PRICE_TYPE, "SalesPrice"),
        Field("sales_date", "date", "SalesDate"),
        Field("volume", "string", "Volume"),
        Field("classification", "string", "Classification"),
        Field("excise_tax", PRICE_TYPE, "ExciseTax"),
        Field("vendor_number", "bigint", "VendorNo"),
        Field("vendor_name", "string", "VendorName"),
    ),
)

PURCHASES = Dataset(
    table="raw_purchases",
    export="purchases",
    loaded="purchases",
    fields=(
        Field("inventory_id", "string", "InventoryId"),
        Field("store_number", "bigint", "Store"),
        Field("brand", "bigint", "Brand"),
        Field("description", "string", "Description"),
        Field("size", "string", "Size"),
        Field("vendor_number", "bigint", "VendorNumber"),
        Field("vendor_name", "string", "VendorName"),
        Field("po_number", "bigint", "PONumber"),
        Field("po_date", "date", "PODate"),
        Field("receiving_date", "date", "ReceivingDate"),
        Field("invoice_date", "date", "InvoiceDate"),
        Field("pay_date", "date", "PayDate"),
        Field("purchase_price", PRICE_TYPE, "PurchasePrice"),
        Field("quantity", "bigint", "Quantity"),
        Field("dollars", AMOUNT_TYPE, "Dollars"),
        Field("classification", "string", "Classification"),
    ),
    has_padded_header=True,
)

INVOICES = Dataset(
    table="vendor_invoices",
    export="vendor_invoice",
    loaded="vendor_invoices",
    fields=(
        Field("vendor_number", "bigint", "VendorNumber"),
        Field("vendor_name", "string", "VendorName"),
        Field("invoice_date", "timestamp_ntz", "InvoiceDate"),
        Field("po_number", "bigint", "PONumber"),
        Field("po_date", "timestamp_ntz", "PODate"),
        Field("pay_date", "timestamp_ntz", "PayDate"),
        Field("quantity", "bigint", "Quantity"),
        Field("dollars", AMOUNT_TYPE, "Dollars"),
        Field("freight", PRICE_TYPE, "Freight"),
        Field("approval", "string", "Approval"),
    ),
    has_padded_header=True,
)

_STOCK_FIELDS = (
    Field("inventory_id", "string", "InventoryId"),
    Field("store_number", "bigint", "Store"),
    Field("city", "string", "City"),
    Field("brand", "bigint", "Brand"),
    Field("description", "string", "Description"),
    Field("size", "string", "Size"),
    Field("on_hand", "bigint", "onHand"),
    Field("price", PRICE_TYPE, "Price"),
)

BEGIN_INVENTORY = Dataset(
    table="begin_inventory",
    export="begin_inventory",
    loaded="begin_inventory",
    fields=(*_STOCK_FIELDS, Field("start_date", "date", "startDate")),
)

END_INVENTORY = Dataset(
    table="end_inventory",
    export="end_inventory",
    loaded="end_inventory",
    fields=(*_STOCK_FIELDS, Field("end_date", "date", "endDate")),
)

PRICE_LIST = Dataset(
    table="purchase_prices",
    export="purchase_prices",
    loaded="purchase_prices",
    fields=(
        Field("line_no", "bigint"),
        Field("brand", "bigint", "Brand"),
        Field("description", "string", "Description"),
        Field("price", PRICE_TYPE, "Price"),
        Field("size", "string", "Size"),
        Field("volume", "string", "Volume"),
        Field("classification", "string", "Classification"),
        Field("purchase_price", PRICE_TYPE, "PurchasePrice"),
        Field("vendor_number", "bigint", "VendorNumber"),
        Field("vendor_name", "string", "VendorName"),
    ),
)

UPLOADS = Dataset(
    table="uploads",
    export=None,
    loaded="uploads",
    fields=(
        Field("upload_id", "bigint"),
        Field("uploaded_at", "timestamp_ntz"),
        Field("dataset", "string"),
        Field("file_name", "string"),
        Field("csv_text", "string"),
    ),
)

ACCOUNTS = Dataset(
    table="app_users",
    export=None,
    loaded="app_users",
    fields=(
        Field("user_id", "bigint"),
        Field("username", "string"),
        Field("user_role", "string"),
        Field("vendor_number", "bigint"),
    ),
)

INVENTORIES = (BEGIN_INVENTORY, END_INVENTORY)
ACTIVITY = (SALES, PURCHASES, *INVENTORIES)
EXPORTS = (SALES, PURCHASES, INVOICES, *INVENTORIES, PRICE_LIST)
