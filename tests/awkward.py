"""Generate small random tables covering the edge cases that the input schemas allow.

Values are sampled from short lists, so ties, duplicates and conflicts are common, and each key type is
skewed toward one hot key. Every nullable column, array, array element and struct field is sometimes null.
All names, contact details and malformed records are synthetic.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_tables

TODAY = date(2019, 11, 20)
EDGE_CASE_DATES = [
    *(
        TODAY + timedelta(days=offset)
        for offset in (1, 0, 0, -1, -3, -4, -10, -11, -24, -25, -29, -30, -31, -200)
    ),
    *(
        date(2019, 3, 31),
        date(2019, 4, 1),
        date(2018, 12, 30),
        date(2018, 12, 31),
        date(2016, 2, 29),
        date(2001, 1, 1),
    ),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(seconds=30),
    timedelta(days=1, microseconds=-1),
]
# US daylight saving transitions skip 2019-03-10 02:30 and repeat 2019-11-03 01:30.
DST_TIMESTAMPS = [datetime(2019, 3, 10, 2, 30), datetime(2019, 11, 3, 1, 30)]
DST_TIMESTAMPS += [datetime(2019, 11, 15), datetime(2018, 6, 30, 12)]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "0.50", "1.25", "-2.50", "12.34", "99.99", "1000")
]
RATIOS = [Decimal(text) for text in ("0", "0.5", "1", "2", "12", "13.333", "24", "-6")]
UNITS = ["PC", "PC", "DZ", "BX", "CS", ""]
ZONES = ["Z1", "Z1", "Z2", "z1", "R1", "UNKNOWN"]
STATES = ["S1", "S1", "S2"]
TERRITORIES = ["T1", "T1", "T2", "Z1", "ALL"]
CHANNELS = ["general", "general", "General ", "modern", "pharmacy", "online", ""]
NAMES = [
    *(
        "Rim Mart",
        "rim mart  ",
        " Rim Mart",
        "Rym Mord",
        "Ashcraft",
        "Ascroft",
        "Tymczak",
        "Pfister",
        "Whhw",
        "Hwang",
    ),
    *(
        "🛒 Crème MART 24/7",
        "Žižk [a]] 9 x",
        "दुकान",
        "x' or '1'='1 ",
        "7\n!",
        '"A ""B""" ',
    ),
    *("", "  ", "r" * 128, "R" * 129),
]
EMAILS = ["a@shop.example", "A@SHOP.example ", "b@shop.example", "", " "]
MOBILES = ["0001234567", "0001234567 ", "0001", "00012", "000", "0", ""]
GUIDS = [
    *("1bcc179f-f59b-4a5e-a889-d1ff46def3ac", "1BCC179F-F59B-4A5E-A889-D1FF46DEF3AC"),
    *(
        "2bcc179f-f59b-4a5e-a889-d1ff46def3ac ",
        "3bcc179f-f59b-4a5e-a889-d1ff46def3ac\n",
    ),
    *(
        "4bcc179f-f59b-4a5e-a889-d1ff46def3ac",
        "00000000-0000-0000-0000-000000000000",
        "none",
        "",
    ),
]
NUMBER_STRINGS = [
    *(
        "12",
        " +007 ",
        "-2147483648",
        "2147483648",
        "12.5",
        "12.505",
        "12.",
        ".5",
        "1,000",
        "1e3",
        "",
        " ",
        "-",
        "5\n",
    ),
    *("9" * 16, "9" * 17, "٣"),
]
DATE_STRINGS = [
    *(
        "2019-02-28",
        " 2019-02-29",
        "2016-02-29 ",
        "20191120",
        "20191301",
        "1/2/2019",
        "01/02/2019",
    ),
    *("13/1/2019", "1/2/19", "0000-01-01", "1500-02-29", ""),
    *(
        "2019-1-2",
        "2079-06-06 23:59:59",
        "2079-06-07",
        "1899-12-31",
        "1753-01-01",
        "1752-12-31",
        "9999-12-31 23:59:59",
    ),
    *(
        "2019-03-10 02:30:00",
        "2019-01-01 24:00:00",
        "2019-01-01T10:00:00",
        "2019-01-01\n",
    ),
]


class _RandomValueGenerator(random.Random):
    def among(self, values: list) -> object:
        """Return a random element of ``values``, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(values)

    def flag(self, yes_weight: int = 4) -> object:
        return self.among(["Y"] * yes_weight + ["N", "N", "y"])

    def list_of(
        self, element_factory: Callable[[], object], max_length: int
    ) -> list | None:
        return self.among(
            [
                [
                    self.among([element_factory()])
                    for _ in range(self.randint(0, max_length))
                ]
            ]
        )

    def moment(self) -> datetime:
        timestamp = datetime.combine(
            self.choice(EDGE_CASE_DATES), datetime.min.time()
        ) + self.choice(TIME_OFFSETS)
        return self.choice([timestamp, timestamp, self.choice(DST_TIMESTAMPS)])

    def key(self, max_key: int) -> int:
        """Return a skewed foreign key: about a third are 1, and ``max_key + 1`` has no match in the master table."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_key + 1)

    def pieces(self) -> object:
        return self.among([0, -3, 1, 2, 5, 6, 7, 18, 100])


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = _RandomValueGenerator(seed)
    pick_or_null = rng.among
    random_flag = rng.flag
    random_list = rng.list_of
    n_distributors = 30
    n_skus = 60
    n_staff = 80
    n_retailers = 180

    def make_stock_key() -> dict:
        return {"distributor_id": rng.key(n_distributors), "sku_id": rng.key(n_skus)}

    def make_contact_fields() -> dict:
        return {
            "retailer_name": pick_or_null(NAMES),
            "email": pick_or_null(EMAILS),
            "mobile": pick_or_null(MOBILES),
            "status": pick_or_null([0, 1, 1]),
        }

    def make_retailer_code() -> str:
        return rng.choice(["R1", "R1", "r1", "R1 ", "R2", "R3", "R4", "Ŕ5", "🛒", "Ａ"])

    def make_sku(key: int) -> dict:
        return {
            "sku_id": key,
            "sku_name": pick_or_null(NAMES),
            "brand": pick_or_null(["Alba", "alba", "Bora", "Cirro", "Dune", ""]),
            "parent_id": pick_or_null([0, 0, None, rng.key(n_skus)]),
            "planning_sku_id": pick_or_null([None, key, rng.key(n_skus)]),
            "planning_enabled": random_flag(20),
            "active": random_flag(20),
            "deleted": pick_or_null(["N"] * 8 + ["Y", "F"]),
            **{
                unit: pick_or_null([*UNITS, None])
                for unit in ("planning_unit", "sale_unit", "base_unit")
            },
            "multiplier": pick_or_null([0, 0, 0, -1, 3]),
            "promo_end": pick_or_null([None, None, None, *EDGE_CASE_DATES[:4]]),
            "unit_ratios": random_list(
                lambda: {
                    "from_unit": pick_or_null(UNITS),
                    "to_unit": pick_or_null(UNITS[:3]),
                    "ratio": pick_or_null(RATIOS),
                },
                12,
            ),
            "prices": random_list(
                lambda: {
                    "state_code": pick_or_null(STATES),
                    "valid_from": pick_or_null(
                        EDGE_CASE_DATES[:4] + EDGE_CASE_DATES[-4:]
                    ),
                    "rate": pick_or_null(AMOUNTS),
                    "pack_price": pick_or_null(AMOUNTS),
                },
                10,
            ),
            "channels": pick_or_null(
                [[], random_list(lambda: rng.choice(CHANNELS[:4]), 2)]
            ),
            "uplifts": random_list(
                lambda: {
                    "zone_code": pick_or_null(ZONES),
                    **{
                        f"w{week}_pct": pick_or_null([0, 10, 33, -15])
                        for week in (4, 5, 6)
                    },
                },
                5,
            ),
            "schemes": random_list(
                lambda: {
                    "zone_code": pick_or_null(ZONES),
                    "from_date": pick_or_null(EDGE_CASE_DATES),
                    "to_date": pick_or_null(EDGE_CASE_DATES[:6]),
                    "base_qty": pick_or_null([0, -1, 2, 5]),
                    "free_qty": pick_or_null([0, 1, 2]),
                    "active": random_flag(),
                },
                10,
            ),
            "mappings": random_list(
                lambda: {
                    "mapped_code": pick_or_null(["M1", "M2"]),
                    "modified_at": pick_or_null(DST_TIMESTAMPS[:2]),
                },
                4,
            ),
        }

    def make_distributor(key: int) -> dict:
        return {
            "distributor_id": key,
            "distributor_name": pick_or_null(NAMES),
            "region_code": pick_or_null(["R1", "R1", "R2", "a/b=c%", ""]),
            "zone_code": pick_or_null(ZONES),
            "territory_code": pick_or_null([*TERRITORIES, f"T{key}"]),
            "state_code": pick_or_null(STATES),
            "plant_state": pick_or_null(STATES),
            "channel": pick_or_null(CHANNELS),
            "active": random_flag(12),
            "planning_enabled": random_flag(20),
            "direct_account": random_flag(),
            "confirm_flag": pick_or_null(["C", "U", "X", "c"]),
            "outstanding": pick_or_null(AMOUNTS),
            "order_dates": random_list(lambda: rng.choice(EDGE_CASE_DATES[:3]), 9),
        }

    def make_staff_member(key: int) -> dict:
        born_on = pick_or_null(
            [
                date(1980, 2, 29),
                date(1979, 11, 20),
                date(1990, 11, 21),
                date(2000, 1, 31),
                *EDGE_CASE_DATES[:4],
            ]
        )
        return {
            "staff_id": key,
            "first_name": pick_or_null(["Ana", "", None]),
            "middle_name": pick_or_null(["Bo", None]),
            "last_name": pick_or_null(
                ["Cy", "🛒" * 250, "z" * 250 + " ", " " + "z" * 250]
            ),
            "gender": pick_or_null(["Female", "female ", " male", "MALE", "other", ""]),
            "department": pick_or_null(["Sales", "SALES ", " Sales", "Claims", ""]),
            "manager_id": pick_or_null(
                [max(key - 1, 1)] * 3 + [rng.key(n_staff), rng.randint(1, n_staff + 5)]
            ),
            "salary": pick_or_null([0, -7, 100, 100, 250, 301, 999, 1000]),
            "born_on": born_on,
            "hired_on": pick_or_null(
                [
                    *EDGE_CASE_DATES,
                    date(1999, 2, 28),
                    date(2009, 11, 20),
                    date(2013, 12, 1),
                    date(2021, 1, 1),
                ]
            ),
            "deleted": pick_or_null(["N", "F", "n", "Y", "y ", " Y"]),
            "territory_code": pick_or_null(
                [*TERRITORIES, f"T{rng.key(n_distributors)}"]
            ),
            "claims_territory": pick_or_null(TERRITORIES),
            "roles": random_list(
                lambda: rng.choice(["rep", "REP ", " rep", "lead", ""]), 4
            ),
            "geo_mappings": random_list(
                lambda: {
                    "hier_type": pick_or_null([1, 1, 2]),
                    "hier_level": pick_or_null([0, 1, 2, -1]),
                    "hier_code": pick_or_null([*ZONES, *TERRITORIES, "R2", "none"]),
                },
                5,
            ),
        }

    def make_retailer(key: int, natural_key: tuple[int, str]) -> dict:
        return {
            "retailer_id": key,
            "distributor_id": natural_key[0],
            "retailer_code": natural_key[1],
            **make_contact_fields(),
            "address": pick_or_null(["1 Lane\nTown", '"Quoted"\r\n', "🛒" * 40, ""]),
            "category": pick_or_null(
                ["Chemist", "kiosk ", " kiosk", "grocer", "SUPERMARKET ", ""]
            ),
            **{
                name: random_flag()
                for name in ("key_account", "account_active", "transferred")
            },
            "confirm_flag": pick_or_null(["C", "U", "Y", "c"]),
            "rep_id": pick_or_null([0, 1, 2, 3, n_staff + 1]),
            "row_guid": pick_or_null(GUIDS),
            "credit_limit": pick_or_null(NUMBER_STRINGS),
            "opened_on": pick_or_null(DATE_STRINGS),
            "created_at": rng.moment(),
        }

    def make_retailer_change(key: int) -> dict:
        attribute_choices = {
            "attr_name": ["Club", "club ", " club"],
            "attr_value": ["YES", "yes ", " yes", "no"],
        }
        return {
            "change_id": key,
            "op": rng.choice("IIUUUUDu"),
            "retailer_id": rng.key(n_retailers + 20),
            "distributor_id": rng.key(n_distributors),
            "retailer_code": make_retailer_code(),
            **make_contact_fields(),
            "attributes": random_list(
                lambda: {
                    name: pick_or_null(values)
                    for name, values in attribute_choices.items()
                },
                3,
            ),
            "created_at": rng.moment(),
            "received_at": rng.choice([rng.moment(), datetime(2019, 10, 1)]),
        }

    def make_trade_line(key: int) -> dict:
        amount_columns = "rate net_rate list_price gross tax scheme_disc special_disc db_disc cash_disc invoice_amount"
        return {
            "line_id": key,
            "kind": rng.choice(
                ["sale"] * 6 + ["undelivered", "return", "return", "salvage", "Sale"]
            ),
            **make_stock_key(),
            "retailer_code": pick_or_null([make_retailer_code()]),
            "doc_no": rng.choice(
                ["D1", "D1", "d1", "D10", "D2", "🛒", "Ａ", f"E{rng.randint(1, 9)}"]
            ),
            "doc_date": rng.choice(EDGE_CASE_DATES),
            "qty": rng.pieces(),
            "unsaleable_qty": rng.pieces(),
            "bill_status": pick_or_null([0, 2, 3, 4]),
            **{name: pick_or_null(AMOUNTS) for name in amount_columns.split()},
            "payouts": random_list(
                lambda: {
                    "scheme_code": pick_or_null(["P1"]),
                    "amount": pick_or_null(AMOUNTS),
                    "run_started_at": pick_or_null([rng.moment()]),
                },
                2,
            ),
            "created_at": rng.moment(),
        }

    def make_billing_line(key: int) -> dict:
        return {
            "doc_no": f"D{key // 3}",
            "line_no": key % 3,
            "bill_type": rng.choice(
                "ZF2D ZF2D ZF2D ZF2D ZL2D ZL22 S1 ZG2D ZC2D ZG22 ZC22 S2 JE JE zf2d".split()
            ),
            "distributor_id": rng.key(n_distributors),
            "doc_date": rng.choice(EDGE_CASE_DATES),
            "alt_date": pick_or_null([None, rng.choice(EDGE_CASE_DATES)]),
            "sku_id": pick_or_null([rng.key(n_skus)]),
            "unit": pick_or_null(UNITS),
            "qty": pick_or_null(
                [*RATIOS, Decimal("-13.5"), Decimal("2.5"), Decimal("0.001")]
            ),
            **{name: pick_or_null(AMOUNTS) for name in ("tax", "discount", "subtotal")},
            "receipt_no": pick_or_null(["", "  ", "0", "0 ", " 0", "G7"]),
            "claim_id": pick_or_null([rng.key(20)]),
            "batch_id": pick_or_null([1, 2]),
            "created_at": rng.moment(),
        }

    def make_stock_report(key: int) -> dict:
        return {
            "report_id": key,
            "kind": rng.choice(["snapshot", "snapshot", "upload", "month_end"]),
            **make_stock_key(),
            "reported_at": rng.moment(),
            "unit": pick_or_null(UNITS),
            "qty": rng.pieces(),
            "transit_qty": rng.pieces(),
            "processed": random_flag(1),
            **{
                name: pick_or_null(AMOUNTS)
                for name in ("net_rate", "list_price", "retailer_price")
            },
        }

    def make_plan_input(key: int) -> dict:
        measure_columns = (
            "avg_daily_qty",
            "safety_days",
            "allocated_qty",
            "invoiced_qty",
            "returned_qty",
        )
        return {
            "input_id": key,
            "kind": rng.choice(
                ["demand", "override", "allocation", "invoiced", "unit"]
            ),
            "distributor_id": rng.key(n_distributors),
            "sku_id": rng.choice(
                [rng.key(n_skus - 3), n_skus + 1] + [rng.key(n_skus - 3)] * 8
            ),
            "run_id": pick_or_null([1, 2, 2]),
            "biz_year": pick_or_null([2018, 2019, 2019, 2019, 2020]),
            "biz_month": pick_or_null([10, 11, 11, 11, 12]),
            "target_pieces": pick_or_null([0, 0, 450, 33, -9]),
            **{name: rng.pieces() for name in measure_columns},
            "unit": pick_or_null(UNITS),
        }

    def make_claim_line(key: int) -> dict:
        return {
            "activity_id": key,
            "claim_id": rng.key(40),
            "distributor_id": rng.key(n_distributors),
            "claim_year": pick_or_null([2016, 2017, 2017, 2018]),
            "claim_month": pick_or_null([6, 7]),
            "amount": pick_or_null(AMOUNTS),
            "tax_code": pick_or_null(["null", "NULL ", " null", "", 'G,"1"\n']),
            **{
                f"{tax}_tax_rate": pick_or_null(RATIOS)
                for tax in ("state", "central", "interstate")
            },
            "batch_id": pick_or_null([1, 2]),
            "journal_generated": random_flag(1),
            "created_at": rng.moment(),
        }

    def make_inbox_record(key: int) -> dict:
        text_values = ["A1", " A1 ", 'say "a", b\\', "two\nlines", "", "  "]
        job_fields = [
            ["Backup", "BACKUP ", " Backup", ""],
            ["1", "1", "1", "0", "1 "],
            ["1"],
        ]
        job_fields += [["20191119", "20191120", "20190310", "20190229", "2019112"]]
        job_fields += [
            ["0", "905", "23000", "235959", "240000", "6000", "1234567", ""],
            ["ok", "failed", "OK", ""],
        ]
        feed = rng.choice(["invoice", "job"])
        field_choices = (
            job_fields
            if feed == "job"
            else [
                [*"0122223", " 2 ", "4", "02", ""],
                text_values,
                DATE_STRINGS[:8],
                *[text_values] * 5,
            ]
        )
        payload = "|".join(rng.choice(options) for options in field_choices)
        return {
            "record_id": key,
            "feed": feed,
            "file_name": f"{feed}.txt",
            "received_at": rng.moment(),
            "payload": pick_or_null([payload] * 12 + [payload + "|", payload[:9], ""]),
        }

    def generate_rows(
        row_factory: Callable[[int], dict],
        n_rows: int,
        *,
        n_duplicates: int = 0,
        key_step: int = 1,
    ) -> list[dict]:
        rows = [row_factory(key * key_step) for key in range(1, n_rows + 1)]
        rows += rng.choices(rows, k=n_duplicates)
        rng.shuffle(rows)
        return rows

    retailer_keys = list(
        dict.fromkeys(
            (rng.key(n_distributors), make_retailer_code())
            for _ in range(10 * n_retailers)
        )
    )
    return write_tables(
        output_dir,
        skus=generate_rows(make_sku, n_skus),
        distributors=generate_rows(make_distributor, n_distributors),
        staff=generate_rows(make_staff_member, n_staff),
        retailers=generate_rows(
            lambda key: make_retailer(key, retailer_keys[key]), n_retailers
        ),
        retailer_feed=generate_rows(make_retailer_change, 500, n_duplicates=60),
        trade_lines=generate_rows(make_trade_line, 1200, key_step=2**40 + 1),
        billing_lines=generate_rows(make_billing_line, 500, n_duplicates=60),
        stock_reports=generate_rows(make_stock_report, 700),
        plan_inputs=generate_rows(make_plan_input, 9000),
        claim_lines=generate_rows(make_claim_line, 120),
        inbox_records=generate_rows(make_inbox_record, 900),
        customer=generate_rows(
            lambda key: {
                "c_custkey": key,
                "c_name": pick_or_null(NAMES),
                "c_nationkey": pick_or_null([1, 2, 3]),
            },
            20,
        ),
        nation=[
            {"n_nationkey": key, "n_name": f"Zone {key}", "n_regionkey": 1}
            for key in (1, 2)
        ],
        region=[{"r_regionkey": 1, "r_name": "North"}],
    )
