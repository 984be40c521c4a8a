"""Input tables for tests. All accounts, texts and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from churnmart.sources.entities import ENTITIES, LOAD_TIME, Entity, Field

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "boolean": pa.bool_(),
}

SCHEMAS = {
    **{
        e.staging_table: pa.schema((name, pa.string()) for name in e.columns)
        for e in ENTITIES
    },
    **{
        e.raw_table: pa.schema(
            [(f.name, ARROW_TYPES[f.data_type]) for f in e.fields]
            + [(LOAD_TIME, ARROW_TYPES["timestamp_ntz"])]
        )
        for e in ENTITIES
    },
    "acquisition_spend": pa.schema(
        {
            "spend_id": pa.int64(),
            "spend_date": pa.date32(),
            "referral_source": pa.string(),
            "campaign": pa.string(),
            "amount_usd": pa.decimal128(10, 2),
        }
    ),
}

Rows = list[dict]


def rows(columns: str, *values: tuple) -> Rows:
    """Build row dicts from space-separated column names. Dates, times and amounts may be strings."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def _cast_if_string(value: object, data_type: pa.DataType) -> object:
    return pa.scalar(value).cast(data_type).as_py() if isinstance(value, str) else value


def append_parquet_file(
    data_dir: Path | str, table: str, data: Rows | pa.Table
) -> None:
    """Append a Parquet file to a table. Columns missing from a row are written as null."""
    schema = SCHEMAS[table]
    path = Path(data_dir, f"{table}.parquet")
    if not isinstance(data, pa.Table):
        typed_rows = [
            {c: _cast_if_string(v, schema.field(c).type) for c, v in row.items()}
            for row in data
        ]
        data = pa.Table.from_pylist(typed_rows, schema)
    path.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(data.cast(schema), path / "_incoming")
    (path / "_incoming").rename(path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_tables(data_dir: Path, **tables: Rows | pa.Table) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_table(data_dir: str, table: str) -> Rows:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def build_worked_example() -> dict[str, Rows]:
    """Build a three-account dataset whose results were calculated by hand as of 2025-01-15."""
    return {
        "raw_accounts": rows(
            "account_id signup_date",
            ("acc1", "2023-01-31"),
            ("acc2", "2024-11-10"),
            ("acc3", None),
        ),
        "raw_subscriptions": rows(
            "subscription_id account_id start_date end_date plan_tier seats mrr_amount arr_amount",
            ("sub1", "acc1", "2023-01-31", "2023-08-01", "Basic", 5, "100", "1200"),
            ("sub2", "acc1", "2023-06-15", None, "Pro", 10, "250", "3000"),
            ("sub3", "acc2", "2024-11-10", None, "Enterprise", 20, "500", "6000"),
            ("sub4", "acc2", "2024-12-01", "2024-11-01", "Pro", 1, "50", "600"),
        ),
        "raw_feature_usage": rows(
            "usage_id subscription_id usage_date feature_name is_beta_feature usage_count",
            ("use1", "sub1", "2023-02-14", "export", False, 3),
            ("use2", "sub1", "2023-02-15", "Export", True, 4),
            ("use2", "sub1", "2023-03-02", "search", False, 1),
            ("use4", "sub1", "2023-03-03", "share", False, 1),
            ("use5", "sub1", "2022-12-31", "import", False, 1),
        ),
        "raw_support_tickets": rows(
            "ticket_id account_id submitted_at closed_at resolution_time_hours priority"
            " satisfaction_score",
            ("tkt1", "acc2", "2024-11-16", "2024-11-17 00:30:00", 24, "High", 5),
            ("tkt2", "acc2", "2024-11-18", "2024-11-20 10:00:00", 58, "urgent", None),
            ("tkt3", "acc2", "2024-11-19", None, None, "high", 4),
        ),
        "raw_churn_events": rows(
            "churn_event_id account_id churn_date reason_code refund_amount_usd",
            ("evt1", "acc1", "2023-08-01", "support", "10.00"),
            ("evt2", "acc1", "2024-02-01", "budget", "5.50"),
            ("evt3", "acc3", "2024-03-10", "support", None),
        ),
    }


LABELS = {
    "account_name": ['"Zoë", Ltd\\', "Acme", "", " padded ", "🙂" * 100],
    "industry": ["Retail", " RETAIL ", "Hôtellerie", "HÔTELLERIE", "", "retail\t"],
    "country": ["US", "us", "DE", ""],
    "referral_source": ["search", "SEARCH", ""],
    "plan_tier": ["Basic", " basic", "Pro", "PRO  ", "Enterprise", "", "pro\xa0"],
    "billing_frequency": ["Monthly", " annual", ""],
    "reason_code": [
        "pricing",
        "Support",
        "support ",
        "features",
        "unknown",
        "",
        "Ärger",
        "ｚ",
    ],
    "priority": ["low", "High", " urgent", "URGENT", "high\t", ""],
    "feature_name": ["a", " A", "b", "c", "d", "e", "f", "G ", "Übersicht", "", "a\t"],
    "feedback_text": [
        "None",
        " None ",
        "none",
        "",
        "  ",
        "123 !",
        "Too costly, too COSTLY.",
        "解約します。 Très déçus",
        'Slow "help"\r\ndesk\\',
        "It's no_good 🙁",
    ],
}
AMOUNTS = [Decimal(text) for text in ("0", "-45.50", "0.05", "10", "10", "99999999.99")]
BOUNDARY_DATES = [
    "1999-12-31",
    "2019-12-15",
    "2020-12-31",
    "2022-12-02",
    "2022-12-03",
    "2022-12-31",
    "2023-01-01",
    "2023-01-31",
    "2023-02-01",
    "2023-03-01",
    "2023-03-31",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-06-30",
    "2025-07-01",
    "2025-09-30",
    "2025-11-30",
    "2025-12-01",
    "2025-12-29",
    "2025-12-31",
    "2026-01-01",
    "2099-12-31",
]
EDGE_CASE_TEXT_BY_TYPE = {
    "string": ["", "  ", "x" * 31, "y" * 1001],
    "date": [
        "2024-02-30",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024",
        "2024-1-5",
        "2024-01-05 23:59:59",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "٢٠٢٤-٠١-٠٥",
        "",
    ],
    "int": [
        "12.0",
        "+7",
        "-0",
        "007",
        "2147483648",
        "-2147483648",
        "1e3",
        "1_0",
        "５",
        "5\t",
        "5\n",
        "0" * 40 + "9",
        "+",
        "",
    ],
    "smallint": ["255", "256", "-1", "-0", "+3", "70000", "4.0", ""],
    "decimal(10,2)": [
        "1.005",
        "-1.005",
        ".5",
        "5.",
        ".",
        "99999999.994",
        "99999999.995",
        "1e3",
        "$9.50",
        "1.2.3",
        "0.00" + "4" * 50,
        "NaN",
        "-0.001",
        "",
    ],
    "boolean": ["TRUE", "fAlSe", "1", "0", "yes", "t", "01", "true\n", "falſe", ""],
}
EDGE_CASE_TEXT_BY_TYPE["timestamp_ntz"] = EDGE_CASE_TEXT_BY_TYPE["date"]
TABLE_ROW_COUNTS = {
    "accounts": 90,
    "subscriptions": 420,
    "churn_events": 110,
    "feature_usage": 3000,
    "support_tickets": 700,
}


class EdgeCaseTableGenerator:
    """Generate random tables with many nulls, ties, boundary dates, orphans and malformed strings.

    Keys are skewed: one account has a third of the records, one subscription a third of the usage.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def all(self) -> dict[str, Rows]:
        tables = {}
        for entity in ENTITIES:
            raw_rows = [
                self._record(entity, index)
                for index in range(TABLE_ROW_COUNTS[entity.name])
            ]
            if entity.name == "subscriptions":
                self._renew(raw_rows)
            if not entity.id_is_unique:
                raw_rows += [
                    {**row, LOAD_TIME: self._moment()} for row in raw_rows[::7]
                ]
                raw_rows += [{**row, entity.id: None} for row in raw_rows[::50]] * 2
            tables |= {
                entity.raw_table: raw_rows,
                entity.staging_table: self._delivery(entity, raw_rows),
            }
        return tables | {
            "acquisition_spend": [self._spend(index) for index in range(200)]
        }

    def _spend(self, spend_id: int) -> dict:
        column_types = {
            "spend_date": "date",
            "referral_source": "string",
            "amount_usd": "decimal(10,2)",
        }
        return {"spend_id": spend_id} | {
            name: self._value(Field(name, dtype))
            for name, dtype in column_types.items()
        }

    def _day(self) -> date:
        if self.random.random() < 0.3:
            return date.fromisoformat(self.random.choice(BOUNDARY_DATES))
        span_days = self.random.choice([70, 700])
        return date(2024, 1, 20) + timedelta(days=self.random.randrange(span_days))

    def _moment(self) -> datetime:
        midnight = datetime.combine(self._day(), datetime.min.time())
        return midnight + timedelta(seconds=self.random.choice([0, 1800, 9000, 86399]))

    def _value(self, field: Field) -> object:
        if self.random.random() < (0.3 if field.name == "end_date" else 0.08):
            return None
        if field.is_text:
            return self.random.choice(LABELS[field.name])
        values_by_type = {
            "date": [self._day()],
            "timestamp_ntz": [self._moment()],
            "int": [-7, 0, 1, 3, 23, 24, 2**31 - 1, self.random.randrange(100)],
            "smallint": [0, 1, 2, 3, 4, 4, 5, 5, 255],
            "decimal(10,2)": AMOUNTS,
            "boolean": [True, False],
        }
        return self.random.choice(values_by_type[field.data_type])

    def _parent(self, prefix: str, parent_count: int) -> str:
        random_value = self.random.random()
        if random_value < 0.05:
            return self.random.choice(
                ["", f"{prefix.lower()}1", f"{prefix}1 ", "A2", "S2"]
            )
        return f"{prefix}{0 if random_value < 0.38 else self.random.randrange(parent_count * 11 // 10)}"

    def _record(self, entity: Entity, index: int) -> dict:
        prefix = "T" if entity.id == "ticket_id" else entity.id[0].upper()
        loaded_at = self.random.choice([None, self._moment()])
        row = {entity.id: f"{prefix}{index}", LOAD_TIME: loaded_at}
        if entity.parent_id == "account_id":
            row["account_id"] = self._parent("A", TABLE_ROW_COUNTS["accounts"])
        elif entity.parent_id:
            row["subscription_id"] = self._parent(
                "S", TABLE_ROW_COUNTS["subscriptions"]
            )
        return row | {
            f.name: self._value(f) for f in entity.fields if f.name not in row
        }

    def _renew(self, subscriptions: Rows) -> None:
        """Make the hot-key subscription valid and turn half the subscriptions into renewal chains."""
        subscriptions[0] |= {
            "account_id": "A0",
            "start_date": date(2023, 1, 1),
            "end_date": None,
        }
        last_end_by_account = {}
        for row in subscriptions[1::2]:
            previous_end = last_end_by_account.get(
                row["account_id"], date(2023, 11, 30)
            )
            row["start_date"] = previous_end + timedelta(
                days=self.random.choice([0, 1] * 8 + [2, 90])
            )
            row["end_date"] = row["start_date"] + timedelta(
                self.random.choice([0, 1, 29, 30, 45])
            )
            last_end_by_account[row["account_id"]] = row["end_date"]

    def _as_text(self, entity: Entity, row: dict, dirt: float) -> dict:
        staged_row = {}
        for field in entity.fields:
            text = None if row[field.name] is None else str(row[field.name])
            if self.random.random() < (
                dirt / 4 if field.is_text or field.strict else dirt
            ):
                text = self.random.choice(
                    [None, *EDGE_CASE_TEXT_BY_TYPE[field.data_type]]
                )
            staged_row[field.name] = text and self.random.choice(
                [text, text, f"  {text} "]
            )
        return staged_row

    def _delivery(self, entity: Entity, raw_rows: Rows) -> Rows:
        row_count = TABLE_ROW_COUNTS[entity.name]
        replayed_rows = [
            self._as_text(entity, row, dirt=0) for row in raw_rows[1:row_count:4]
        ]
        indices = [*range(2, row_count, 12), *range(row_count, row_count * 3 // 2)]
        upsert_rows = [
            self._as_text(entity, self._record(entity, n), dirt=0.3) for n in indices
        ]
        conflicting_rows = [
            self._as_text(entity, self._record(entity, n), dirt=0.1)
            for n in indices[::9]
        ]
        staged_rows = (
            replayed_rows
            + upsert_rows
            + conflicting_rows
            + upsert_rows[::5]
            + [dict.fromkeys(entity.columns)]
        )
        self.random.shuffle(staged_rows)
        return staged_rows
