"""Test ingestion of invoice requests, job logs and DDL events. All payloads, including malformed ones, are synthetic."""

from datetime import date, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.builders import make_inbox_record
from tests.support import collect_sorted_rows, run_sql, settings, write_tables
from tradeloom.plans.inbox import invoice_requests, schema_events
from tradeloom.plans.inbox.invoice_headers import apply_invoice_requests
from tradeloom.plans.inbox.scheduler_log import strict_job_log_load
from tradeloom.sources.store import JOB_LOG

ERROR_CODES = {
    ' 2 |I1|2/28/2019|C1|The "Shop", Ltd|1 Lane||Z1': 0,
    "1||not a date|C1||||": 0,
    "0|I1||||||": 0,
    "": -1,
    "2|I1|2019-02-28|C1|A|B|1 Lane||Z1": -1,
    "|I1||||||": 1,
    "02|I1||||||": 1,
    "3|  ||||||": 2,
    "1|I1||||||": 3,
    "1|||||||": 4,
    "2|I1|2019-02-29|||||": 5,
    "2|I1|2019-02-28|||||": 6,
    "2|I1|2019-02-28|C1||||": 7,
    "2|I1|2019-02-28|C1|Shop||Town|": 8,
    "2|I1|2019-02-28|C1|Shop|1 Lane|| ": 9,
}


def test_requests_are_loaded_or_quarantined_with_first_error_code(
    spark, tmp_path, store, store_dir
):
    input_dir = tmp_path / "in box"
    lines = list(ERROR_CODES)
    (input_dir / "day=2").mkdir(parents=True)
    files = {"a+b [1]%.txt": lines[:9], "day=2/b.txt": lines[9:]}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        for (name, file_lines), line_ending in zip(
            files.items(), ("\n", "\r\n"), strict=True
        ):
            (input_dir / name).write_bytes(line_ending.join(file_lines).encode())
            validation_df = invoice_requests.load_invoice_requests(
                spark, str(input_dir), store_dir=store_dir
            )

    records = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    expected = [(name, line_no, ERROR_CODES[line]) for name, line_no, line in records]
    assert (
        collect_sorted_rows(validation_df, "file_name", "line_no", "error_code")
        == expected
    )
    assert validation_df.select("error_text").distinct().count() == len(
        set(ERROR_CODES.values())
    )
    valid_rows = collect_sorted_rows(
        store.read(invoice_requests.VALID_REQUESTS), *invoice_requests.REQUEST_FIELDS
    )
    assert valid_rows[-1] == (
        "2",
        "I1",
        date(2019, 2, 28),
        "C1",
        'The "Shop", Ltd',
        "1 Lane",
        None,
        "Z1",
    )
    quarantined_df = store.read(invoice_requests.QUARANTINED_REQUESTS)
    assert (
        collect_sorted_rows(quarantined_df, "file_name", "line_no", "payload")
        == records[3:]
    )


def test_requests_are_applied_in_order_without_reusing_generated_numbers(
    spark, tmp_path, store, store_dir
):
    input_dir = tmp_path / "requests"
    input_dir.mkdir()

    def apply_requests(**files):
        for name, lines in files.items():
            (input_dir / name).write_bytes("\n".join(lines).encode("latin-1"))
        headers_df = apply_invoice_requests(spark, str(input_dir), store_dir=store_dir)
        return collect_sorted_rows(
            headers_df,
            "invoice_no",
            "requested_no",
            "customer_id",
            "file_name",
            "line_no",
        )

    def make_upsert(invoice_no, customer_id):
        return f"2|{invoice_no}|2019-02-28|{customer_id}|Shop|1 Lane||Z1"

    first_file_lines = [
        make_upsert("I1", "C1"),
        "1|||C2||||",
        make_upsert("G7", "C3"),
        "\xff",
    ]
    assert apply_requests(
        a=first_file_lines, b=[make_upsert("I1", "C4"), make_upsert("", "C5")]
    ) == [
        ("G7", "G7", "C3", "a", 3),
        ("G8", None, "C2", "a", 2),
        ("G9", None, "C5", "b", 2),
        ("I1", "I1", "C4", "b", 1),
    ]
    updated_rows = apply_requests(
        c=["3|G9||||||", "3|G7||||||", "0|I1||||||", "1|||C6||||"]
    )
    assert updated_rows == [
        ("G10", None, "C6", "c", 4),
        ("G8", None, "C2", "a", 2),
        ("I1", "I1", "C4", "b", 1),
    ]
    version = store.current().number
    assert apply_requests() == updated_rows and store.current().number == version
    assert collect_sorted_rows(
        store.read(invoice_requests.QUARANTINED_REQUESTS), "line_no", "payload"
    ) == [(4, "\ufffd")]


LOG_PARSE_ERRORS = {
    None: "layout",
    "j|1|1|20190228|0|ok|": "layout",
    "j|1.0|1|20190229|0|ok": "number",
    "j|1|2147483648|20190228|0|ok": "number",
    "j|1|1|20190229||ok": "date",
    "j|1|1|101|240000|ok": "date",
    "j|1|1||60|ok": "time",
    "j|1|1|20190228|-1|ok": "time",
}


def test_malformed_log_record_fails_first_attempt_and_is_quarantined(
    spark, tmp_path, store, store_dir
):
    def load(*payloads):
        records = [
            make_inbox_record(record_id, "job", payload)
            for record_id, payload in enumerate(payloads)
        ]
        return collect_sorted_rows(
            strict_job_log_load(
                spark,
                write_tables(tmp_path, inbox_records=records),
                store_dir=store_dir,
            )
        )

    valid_payload = " Backup |+1|02|20190310|23005|ok"
    undated_payload = "j|||||"
    valid_row = (
        0,
        None,
        1,
        "Backup",
        1,
        2,
        datetime(2019, 3, 10, 2, 30, 5),
        "2019-03-10 02:30:05",
        "ok",
    )
    assert load(valid_payload) == [valid_row] and JOB_LOG not in store.current()
    error_rows = [
        (record_id, error, *[None] * 7)
        for record_id, error in enumerate(LOG_PARSE_ERRORS.values(), 2)
    ]
    for _ in range(2):
        assert load(valid_payload, undated_payload, *LOG_PARSE_ERRORS) == [
            valid_row,
            (1, None, 2, "j", *[None] * 5),
            *error_rows,
        ]
    ((job, reason),) = collect_sorted_rows(store.read(JOB_LOG), "job", "reason")
    assert job.endswith("attempt 1") and reason in [
        f"record {row[0]} has a faulty {row[1]}" for row in error_rows
    ]


def make_event_xml(kind, post_time="2019-01-02T03:04:05.678", command="drop table t"):
    return (
        f"<EVENT_INSTANCE><EventType>{kind}</EventType><PostTime>{post_time}</PostTime>"
        f"<ObjectName>{'n' * 300}</ObjectName>"
        f"<TSQLCommand><CommandText>\n{command}</CommandText></TSQLCommand></EVENT_INSTANCE>"
    )


def test_ddl_events_are_audited_once_and_malformed_events_quarantined(
    spark, tmp_path, store, store_dir
):
    payloads = [
        make_event_xml("DROP_TABLE"),
        make_event_xml("ALTER_TABLE", "2019-02-30T00:00:00", "🛒" * 3000),
        make_event_xml("drop_table"),
    ]
    payloads += [make_event_xml("DROP_TABLE")[:-1], None, make_event_xml("DROP_TABLE")]
    records = [
        make_inbox_record(record_id, "ddl", payload)
        for record_id, payload in enumerate(payloads)
    ]
    for batch in (records[:4], records):
        audit_df = schema_events.ddl_audit_log(
            spark, write_tables(tmp_path, inbox_records=batch), store_dir=store_dir
        )

    drop_event = (
        True,
        "DROP_TABLE",
        None,
        "n" * 250,
        None,
        "drop table t",
        datetime(2019, 1, 2, 3, 4, 5, 678_000),
    )
    alter_event = (True, "ALTER_TABLE", None, "n" * 250, None, "🛒" * 2500, None)
    unparsed_event = (False, *[None] * 6)
    assert collect_sorted_rows(audit_df) == [
        (0, *drop_event),
        (1, *alter_event),
        (3, *unparsed_event),
        (4, *unparsed_event),
        (5, *drop_event),
    ]
    assert collect_sorted_rows(
        store.read(schema_events.DDL_QUARANTINE), "record_id", "payload"
    ) == [(3, payloads[3]), (4, None)]


def parse_with_dom(record_id, payload):
    try:
        document = minidom.parseString(payload or "")
    except ExpatError:
        return (record_id, False, *[None] * 6)

    def get_text(tag):
        nodes = [
            node
            for element in document.getElementsByTagName(tag)[:1]
            for node in element.childNodes
        ]
        return "".join(node.data for node in nodes).strip()[:2500] or None

    fields = map(
        get_text,
        ["EventType", "DatabaseName", "ObjectName", "LoginName", "CommandText"],
    )
    try:
        posted_at = datetime.fromisoformat(get_text("PostTime") or "")
    except ValueError:
        posted_at = None
    return (record_id, True, *fields, posted_at)


def test_sample_events_match_dom_parser(spark, sample_dir):
    records = collect_sorted_rows(
        run_sql(
            sample_dir,
            "SELECT record_id, payload FROM inbox_records WHERE feed = 'ddl'",
        )
    )
    events = [parse_with_dom(*record) for record in records]
    expected = [
        row
        for row in events
        if not row[1] or row[2] in ("CREATE_TABLE", "ALTER_TABLE", "DROP_TABLE")
    ]
    assert (
        collect_sorted_rows(schema_events.ddl_audit_log(spark, sample_dir)) == expected
    )
