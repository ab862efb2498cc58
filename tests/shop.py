"""Build small synthetic source tables for tests with hand-computed expected results."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tests.tables import write_sources

# Base timestamp for the test data (a Tuesday).
T = datetime(2024, 3, 5, 10)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
DELETED = {"logically_deleted": 1}


class SourceBuilder:
    """Build source tables seeded with three products and a few actions. Rows default to not deleted."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.tables = defaultdict(list)
        for product_sk, product_type in enumerate(
            ("TV", "Broadband", "TALK USAGE"), start=1
        ):
            product_fields = {
                "catalogue_id": f"0000{product_sk}",
                "prod_desc": f"Basic {product_type}",
            }
            self.add(
                "product_dim",
                product_sk=product_sk,
                product_type=product_type,
                **product_fields,
            )
        for action_code, sale_type, action_type, priority in (
            ("ADD", "NEW", "SALE", 2),
            ("ADD", "CROSS", "SALE", 1),
            ("ADD", "TRIAL", "SALE", None),
            ("REMOVE", "NEW", "churn", 3),
        ):
            action_fields = {
                "action_type": action_type,
                "action_sale_type": f"{action_code} {sale_type}",
            }
            self.add(
                "action_map",
                action_code=action_code,
                sale_type=sale_type,
                priority=priority,
                **action_fields,
            )

    def add(self, table: str, **row) -> None:
        self.tables[table].append({"logically_deleted": 0, **row})

    def line(
        self, n: int, order=..., portfolio=..., product=1, copies=1, **overrides
    ) -> None:
        """Add order line n, a sale at time T of portfolio product n. Order and portfolio IDs default to n."""
        row = dict(
            line_type="ONEOFF", status_code="ACTIVE", action_code="ADD", sale_type="NEW"
        )
        row |= dict(
            order_line_id=n,
            order_id=n if order is ... else order,
            portfolio_product_id=n,
        )
        for _ in range(copies):
            self.add("order_line", **{**row, "created": T, "loaded_at": T, **overrides})
        self.add(
            "portfolio_product",
            portfolio_product_id=n,
            portfolio_id=n if portfolio is ... else portfolio,
            subscription_id=overrides.get("subscription_id", n),
            catalogue_id=f"0000{product}",
        )

    def service(self, name: str, parent: str | None = None, **overrides) -> None:
        self.add(
            "service_instance", service_instance_id=name, parent_id=parent, **overrides
        )

    def account(self, n: int, category: str | None = None, **overrides) -> None:
        """Add account n with account number ACn, last updated n seconds after T."""
        row = {
            "billing_account_id": n,
            "account_number": f"AC{n}",
            "last_update": T + n * SECOND,
        }
        self.add("billing_account", **row | overrides)
        self.add(
            "customer_account", src_system_id=n, office="FRONT", account_number=f"AC{n}"
        )
        back_office_row = {
            "src_system_id": -n,
            "front_src_system_id": n,
            "account_category": category,
        }
        self.add("customer_account", office="BACK", **back_office_row)

    def unit(
        self,
        n: int,
        portfolio_product_id: int,
        created: datetime | None,
        reference_id: str | None,
    ) -> None:
        self.add(
            "price_unit_link",
            portfolio_product_id=portfolio_product_id,
            price_unit_id=n,
        )
        self.add(
            "price_unit", price_unit_id=n, created=created, reference_id=reference_id
        )

    def written(self) -> str:
        """Write the current tables and return their location."""
        return write_sources(self.folder, **self.tables)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.select(*columns).coalesce(1).sort(*columns).collect()
    ]
