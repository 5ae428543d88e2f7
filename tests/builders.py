"""Row builders with default values, so each test only overrides the columns it exercises."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

TODAY = date(2019, 11, 20)
NOON = datetime(2019, 11, 20, 12)

_ids = count(1)


def make_sku(sku_id=1, **columns) -> dict:
    return {
        "sku_id": sku_id,
        "active": "Y",
        "deleted": "N",
        "planning_enabled": "Y",
        "base_unit": "PC",
    } | columns


def distributor(distributor_id=1, **columns) -> dict:
    defaults = {
        "zone_code": "Z",
        "state_code": "S",
        "active": "Y",
        "planning_enabled": "Y",
        "order_dates": [TODAY],
    }
    return {"distributor_id": distributor_id} | defaults | columns


def make_retailer(retailer_id=1, **columns) -> dict:
    defaults = {
        "distributor_id": 1,
        "retailer_code": f"R{retailer_id}",
        "status": 1,
        "created_at": NOON,
    }
    return {"retailer_id": retailer_id} | defaults | columns


def make_retailer_change(change_id, op, retailer_id, **columns) -> dict:
    return make_retailer(retailer_id, **columns) | {
        "change_id": change_id,
        "op": op,
        "received_at": NOON,
    }


def sale(doc_date=TODAY, **columns) -> dict:
    line_id = next(_ids)
    keys = {
        "distributor_id": 1,
        "retailer_code": "R1",
        "doc_no": f"D{line_id}",
        "sku_id": 1,
    }
    measures = {
        "qty": 1,
        "rate": Decimal(10),
        "net_rate": Decimal(10),
        "gross": Decimal(10),
        "tax": Decimal(0),
    }
    return (
        {"line_id": line_id, "kind": "sale", "doc_date": doc_date, "created_at": NOON}
        | keys
        | measures
        | columns
    )


def stock_report(kind, **columns) -> dict:
    defaults = {"distributor_id": 1, "sku_id": 1, "reported_at": NOON, "unit": "PC"}
    return {"report_id": next(_ids), "kind": kind} | defaults | columns


def make_plan_input(kind, **columns) -> dict:
    defaults = {
        "distributor_id": 1,
        "sku_id": 1,
        "run_id": 1,
        "biz_year": 2019,
        "biz_month": 11,
    }
    return {"input_id": next(_ids), "kind": kind} | defaults | columns


def make_billing_line(bill_type="ZF2D", **columns) -> dict:
    defaults = {
        "line_no": 1,
        "distributor_id": 1,
        "doc_date": TODAY,
        "sku_id": 1,
        "unit": "PC",
        "created_at": NOON,
    }
    return {"doc_no": f"B{next(_ids)}", "bill_type": bill_type} | defaults | columns


def make_inbox_record(record_id, feed, payload) -> dict:
    return {
        "record_id": record_id,
        "feed": feed,
        "file_name": f"{feed}.txt",
        "received_at": NOON,
        "payload": payload,
    }
