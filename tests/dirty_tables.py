"""Small synthetic marketplace dataset for tests, with data quality issues in nearly every row."""

import math
import random
from datetime import datetime, timedelta
from typing import Any

from tests.support import Record, make_csv_records
from tillworks.schemas import DATASETS, ORDER_TIMES, Dataset

GUEST_ID = "guest"

_LAST_LOADED_AT = datetime(2024, 6, 28, 6)
_INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "  ",
        "n/a",
        "2023-02-30 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-1-5 10:00:00",
    ),
    *(
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00.25",
        "01/05/2024 10:00:00",
        "0000-00-00 00:00:00",
    ),
    *(" 2024-01-05 10:00:00", "2024-01-05 10:00:00\n", "2024-01-05 10:00:0Z"),
]
_EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2099-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "2024-01-01 00:00:00",
]
_EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -5.0,
    0.004,
    0.005,
    1.005,
    2.675,
    99.995,
    100.0,
    500.0,
    1e12,
    9e9,
    math.nan,
    math.inf,
]
_CITIES = [
    "porto",
    "Porto",
    " porto ",
    "são",
    "são",
    'vila "nova", sul',
    "～",
    "\U0001f600",
    "",
    None,
]
_MESSAGES = [
    None,
    "",
    "  ",
    "good",
    'say "no", twice\nand again',
    "tab\tand \\ slash\r\n",
    "\U0001f600 ",
    '"',
    ",\n,",
]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate all input tables, skewed toward a few hot keys."""
    return _MarketplaceGenerator(seed).tables()


class _MarketplaceGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[Record]]:
        table_specs = {
            "raw_orders": (self._order, 260),
            "raw_customers": (self._customer, 110),
            "raw_payments": (self._payment, 330),
            "raw_reviews": (self._review, 150),
            "raw_products": (self._product, 25),
            "raw_order_items": (self._item, 400),
            "raw_sellers": (self._seller, 10),
        }
        tables = {
            name: self._with_repeats(
                [
                    {**make_row(), "_loaded_at": self._load_time()}
                    for _ in range(num_rows)
                ]
            )
            for name, (make_row, num_rows) in table_specs.items()
        }
        guest = {
            **self._customer(),
            "customer_id": GUEST_ID,
            "customer_unique_id": "anyone",
            "_loaded_at": _LAST_LOADED_AT,
        }
        tables["raw_customers"] += [guest] * 3
        tables["order_changes"] = self._with_repeats(
            [self._change(change_id) for change_id in range(300)]
        )
        tables["csv_records"] = [
            *(
                record
                for dataset in DATASETS
                for record in self._files(dataset, tables[dataset.table])
            ),
            *make_csv_records(
                "coupons",
                "c.csv",
                "code,percent,code,",
                "A,10,x,",
                "B,-3,y,1.5",
                'C,"7,z,',
            ),
        ]
        return tables

    def _mostly(self, default: Any, edge_cases: list) -> Any:
        return self._pick(edge_cases) if self._random.random() < 0.2 else default

    def _id(self, prefix: str, cardinality: int, hot: str | None = None) -> str | None:
        key = (
            hot
            if hot and self._random.random() < 0.2
            else f"{prefix}{self._random.randrange(cardinality)}"
        )
        return self._mostly(
            key,
            [f" {key}", f"{key}  ", f" {key}", key.upper(), f"{key}\t", "", " ", None],
        )

    def _load_time(self) -> datetime:
        return _LAST_LOADED_AT - timedelta(
            days=self._pick([0, 1, 2, 6, 7, 8, 9, 10, 30, 30, 150, 150, 400])
        )

    def _amount(self) -> float | None:
        return self._mostly(self._random.randrange(1, 40) * 7.31, _EDGE_CASE_AMOUNTS)

    def _with_repeats(self, records: list[Record]) -> list[Record]:
        with_duplicates = records + self._random.choices(records, k=len(records) // 8)
        return self._random.sample(with_duplicates, len(with_duplicates))

    def _order(self) -> Record:
        purchased_at = _LAST_LOADED_AT - timedelta(
            minutes=self._random.randrange(-2000, self._pick([60_000, 700_000]))
        )
        event_times = (
            purchased_at + timedelta(hours=self._random.randrange(-30, 400))
            for _ in ORDER_TIMES[1:]
        )
        return {
            "order_id": self._id("o", 150, hot="o1"),
            "customer_id": self._id("c", 70, hot=GUEST_ID),
            "order_status": self._mostly(
                "delivered",
                [" Delivered", "shipped", "CANCELED", "unavailable", "", None],
            ),
            **{
                column: self._mostly(
                    str(timestamp), _INVALID_TIMESTAMPS + _EDGE_CASE_TIMESTAMPS
                )
                for column, timestamp in zip(ORDER_TIMES, [purchased_at, *event_times])
            },
        }

    def _customer(self) -> Record:
        return {
            "customer_id": self._id("c", 70, hot="c1"),
            "customer_unique_id": self._id("p", 90),
            "customer_zip_code": self._pick(["01234", " 1234", None]),
            "customer_city": self._pick(_CITIES),
            "customer_state": self._mostly(
                self._pick(["AA", "BB"]), [" aa", "cc ", "", None]
            ),
        }

    def _payment(self) -> Record:
        return {
            "order_id": self._id("o", 160, hot="o1"),
            "payment_sequential": self._pick([1, 2, None]),
            "payment_type": self._mostly(
                self._pick(["credit_card", "boleto"]),
                ["voucher", "BOLETO", " x", "", None],
            ),
            "payment_installments": self._pick([0, 1, 6, None]),
            "payment_value": self._amount(),
        }

    def _review(self) -> Record:
        return {
            "review_id": self._id("r", 120),
            "order_id": self._id("o", 160, hot="o2"),
            "review_score": self._mostly(self._random.randint(1, 5), [0, 6, -1, None]),
            "review_comment_title": self._pick(_MESSAGES),
            "review_comment_message": self._pick(_MESSAGES),
            "review_creation_date": self._pick(_INVALID_TIMESTAMPS),
            "review_answer_timestamp": self._pick(_EDGE_CASE_TIMESTAMPS),
        }

    def _product(self) -> Record:
        category = self._mostly(
            self._pick(["toys", "books", "tools", "food", "art"]),
            [" TOYS ", "", " ", None],
        )
        return {
            "product_id": self._id("x", 15),
            "product_category_name": category,
            "product_weight_g": self._amount(),
        }

    def _item(self) -> Record:
        return {
            "order_id": self._id("o", 160, hot="o3"),
            "item_no": self._pick([1, 2, None]),
            "product_id": self._id("x", 17),
            "seller_id": self._id("s", 8),
            "price": self._amount(),
            "freight_value": self._amount(),
        }

    def _seller(self) -> Record:
        return {
            "seller_id": self._id("s", 6),
            "seller_state": self._pick(["AA", " bb", None]),
        }

    def _change(self, change_id: int) -> Record:
        change_type = self._pick("IIUUUUD")
        changed_at = _LAST_LOADED_AT + timedelta(
            hours=12 * self._random.randrange(-24, 8)
        )
        after_image = {
            **self._order(),
            "order_status": self._pick(
                ["created", "shipped", " Shipped", "delivered", None]
            ),
        }
        return {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": changed_at,
            "received_at": changed_at
            + timedelta(seconds=self._pick([0, 5, 3600, 3601, 900_000])),
            **(
                {"order_id": after_image["order_id"]}
                if change_type == "D"
                else after_image
            ),
        }

    def _files(self, dataset: Dataset, rows: list[Record]) -> list[Record]:
        """Build CSV exports of ``rows``: a valid file, files with schema drift, and files that fail ingestion."""
        columns = dataset.columns

        def export_csv(
            file_name: str, header: list[str], file_rows: list[Record]
        ) -> list[Record]:
            csv_rows = (
                self._record([row.get(column) for column in header])
                for row in file_rows
            )
            return make_csv_records(
                dataset.name, file_name, ",".join(header), *csv_rows
            )

        return [
            *export_csv("sound.csv", columns, rows),
            *export_csv("moved 100%+é=.csv", columns[::-1], rows[:15]),
            *export_csv("added.csv", [*columns, "note", columns[0]], rows[:15]),
            *export_csv("lacking.csv", columns[1:], rows[:5]),
            *export_csv("_header_only.csv", columns, []),
            *export_csv("headless.csv", columns, rows[:3])[1:],
            *make_csv_records(
                dataset.name, "bad_header.csv", '"' + ",".join(columns), "a,b"
            ),
            *make_csv_records(
                dataset.name,
                "over_budget.csv",
                ",".join(columns),
                "," * (len(columns) - 1),
                *["x"] * 101,
            ),
        ]

    def _record(self, values: list) -> str:
        fields = ["" if value is None else str(value) for value in values]
        corrupt_index = self._random.randrange(len(fields))
        fields[corrupt_index] = self._mostly(
            fields[corrupt_index],
            ["1,5", " 7", "+7", "2147483648", "1e999", ".5e1", "é" * 51],
        )
        quote_all = self._random.random() < 0.3
        record = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set('",\r\n')
                else field
            )
            for field in fields
        )
        return self._mostly(
            record,
            [record] * 8
            + [f'"{record}', f'{record}"', f"{record},", f'a"b{record}', ""],
        )
