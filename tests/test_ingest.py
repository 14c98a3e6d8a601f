from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.plain_parsers import parse_message, parse_purchase
from tests.support import (
    to_sorted_lines,
    bag,
    read_records,
    session_settings,
    create_table_df,
)
from tillhouse.ingest import jobs, purchase_files, synthetic, till_messages
from tillhouse.operators import parallel
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources import schemas
from tillhouse.sources.schemas import (
    PURCHASE_FILES,
    RAW_ORDERS,
    RAW_PURCHASES,
    RAW_SALES,
    SALES_FEED,
)

# Synthetic JSON payloads keyed by expected verdict; most are intentionally invalid.
PAYLOADS = {
    "accepted": [
        '{"sale_id":"S"}',
        ' {"sale_id":"","quantity":null,"sale_date":null}\n',
        '{"sale_id":"S","quantity":-2147483648,"unit_price":1.005,"discount_pct":1e1}',
        '{"sale_id":"S","product_name":"13\\" \\u9752 \\ud83d\\udd0c ","till":{"quantity":"x"}}',
        '{"sale_id":"S","sale_date":"2024-03-10T02:30:00","Quantity":"x"}',
        '{"memo":"' + "m" * 40_000 + '","sale_id":"S"}',
        '{"sale_id":"first","sale_id":"last"}',
    ],
    "malformed": [
        None,
        "",
        "null",
        "PING",
        '[{"sale_id":"S"}]',
        '{"sale_id":"S"',
        '{"sale_id":"S"} x',
        '{"sale_id":"S"}]',
        '{"sale_id":"S"},{"sale_id":"T"}',
        "{'sale_id':'S'}",
        '{"quantity":"two","sale_id":',
        '{"sale_id":"S1","store_id":"A\t,"quantity":2}',
        '{"sale_id":"S\t","quantity":{"a":1,"a":2}}',
    ],
    "bad_value": [
        '{"quantity":"3"}',
        '{"sale_id":"S","quantity":{"a":1,"a":2}}',
        '{"sale_id":"S","quantity":2147483648}',
        '{"sale_id":"S","quantity":1.5}',
        '{"sale_id":"S","quantity":[1]}',
        '{"sale_id":"S","unit_price":"4.10"}',
        '{"sale_id":"S","unit_price":true}',
        '{"sale_id":"S","discount_pct":999.995}',
        '{"sale_id":"S","sale_date":"2023-02-29T00:00:00"}',
        '{"sale_id":"S","sale_date":"2024-01-01T24:00:00"}',
        '{"sale_id":"S","sale_date":"2024-01-01 10:00:00"}',
        '{"sale_id":"S","sale_date":""}',
        '{"sale_id":"S","sale_date":20240101}',
    ],
    "missing_id": ["{}", '{"sale_id":null,"quantity":1}', '{"SALE_ID":"S"}'],
}

# Synthetic CSV lines keyed by expected verdict; most are intentionally invalid.
LINES = {
    "accepted": [
        "U,,,,,,,,,,,",
        'U, V ,"Smith, Jones",P,"13"" \\ screen",-5,4.105,2024-03-10 02:30:00,,,"",""""',
        'U,V,N,P,13" screen,+5,.5,,,,ORDERED,' + "s" * 40_000,
        'U,V,"' + 'a"",' * 10_000 + '",P,N,"7","1e2",,,,,',
    ],
    "malformed": [
        "",
        " ",
        "page break",
        "U,,,,,,,,,,",
        "U,,,,,,,,,,,,",
        'U,,,,,,,,,,,"S',
        'U,"V"x,,,,,,,,,,',
    ],
    "bad_value": [
        ",,,,,12 boxes,,,,,,",
        "U,,,,,2147483648,,,,,,",
        "U,,,,,1.5,,,,,,",
        "U,,,,,,GBP 4.10,,,,,",
        'U,,,,,,"1,000.00",,,,,',
        "U,,,,,,1e16,,,,,",
        "U,,,,,,,2023-02-29 00:00:00,,,,",
        "U,,,,,,,0000-01-01 00:00:00,,,,",
        "U,,,,,,,,2024-01-01,,,",
        "U,,,,,,,,,next week,,",
    ],
    "missing_id": [",,,,,,,,,,,", '"",V,,,,1,1,,,,,'],
}


def create_messages_df(spark, payloads):
    records = [
        dict(message_id=n, received_at="2024-05-01", payload=p) for n, p in payloads
    ]
    return create_table_df(spark, SALES_FEED, records)


def test_parse_messages_handles_edge_cases(spark):
    cases = [
        (verdict, payload)
        for verdict, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    parsed_df = till_messages.parse_messages(
        create_messages_df(spark, enumerate(p for _, p in cases))
    )
    rows = parsed_df.orderBy("message_id").drop(*SALES_FEED.columns).collect()
    for row, (verdict, payload) in zip(rows, cases, strict=True):
        assert (row.verdict, row.asDict()) == (verdict, parse_message(payload)), payload


@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_single_character_mutations_match_reference_parser(spark, partial_results):
    # Synthetic valid payload, intentionally corrupted below.
    valid_payload = (
        '{"sale_id":"S1","store_id":"A\\"","till":{"n":[1,"x"]},"quantity":2,"unit_price":1.50,'
        '"discount_pct":null,"sale_date":"2024-03-09T14:05:00"}'
    )
    payloads = [payload for group in PAYLOADS.values() for payload in group]
    payloads += [
        valid_payload[:position] + character + valid_payload[position + num_replaced :]
        for position in range(len(valid_payload) + 1)
        for character in [*"\t\n\x00\"'\\{}[],:-x ", ""]
        for num_replaced in (0, 1)
    ]
    with session_settings(
        spark, {"spark.sql.json.enablePartialResults": partial_results}
    ):
        parsed_df = till_messages.parse_messages(
            create_messages_df(spark, enumerate(payloads))
        )
        rows = parsed_df.orderBy("message_id").drop(*SALES_FEED.columns).collect()
    results = zip(payloads, rows, strict=True)
    assert [
        payload for payload, row in results if row.asDict() != parse_message(payload)
    ] == []


def test_parse_purchase_lines_handles_edge_cases(spark):
    cases = [(verdict, text) for verdict, texts in LINES.items() for text in texts]
    records = [
        dict(line_id=n, line_no=n + 2, line_text=text)
        for n, (_, text) in enumerate(cases)
    ]
    header = dict(line_id=-1, line_no=1, line_text="U,,,,,,,,,,,")
    parsed_df = purchase_files.parse_lines(
        create_table_df(spark, PURCHASE_FILES, [header, *records])
    )
    rows = parsed_df.orderBy("line_id").drop(*PURCHASE_FILES.columns).collect()
    for row, (verdict, text) in zip(rows, cases, strict=True):
        assert (row.verdict, row.asDict()) == (verdict, parse_purchase(text)), text


def test_amount_overflow_is_marked_bad_value_without_raising(spark):
    payload = '{"sale_id":"S","quantity":2000000000,"unit_price":9e15,"discount_pct":0}'
    line = dict(line_id=1, line_no=2, line_text="U,,,,,2000000000,9e15,,,,,")
    sale = till_messages.parse_messages(
        create_messages_df(spark, [(1, payload)])
    ).first()
    purchase = purchase_files.parse_lines(
        create_table_df(spark, PURCHASE_FILES, [line])
    ).first()
    assert sale.verdict == purchase.verdict == "bad_value"


def test_sales_feed_ingest_is_idempotent(spark, sample_extract, warehouse):
    feed = {row["message_id"]: row for row in read_records(sample_extract, SALES_FEED)}
    expected = {
        n: {"message_id": n, **parse_message(row["payload"])} for n, row in feed.items()
    }
    for _ in range(2):
        actual = jobs.sales_feed_ingest(spark, sample_extract, warehouse.root).collect()
        assert len(actual) == len(expected)
        assert {row.message_id: row.asDict() for row in actual} == expected

    accepted_ids = {n for n, row in expected.items() if row["verdict"] == "accepted"}
    sales_df = warehouse.read(till_messages.TILL_SALES)
    assert sales_df.schema == RAW_SALES.schema
    assert bag(sales_df.select("sale_id", "ingested_at")) == Counter(
        (expected[n]["sale_id"], feed[n]["received_at"]) for n in accepted_ids
    )
    assert bag(warehouse.read(till_messages.QUARANTINED_MESSAGES)) == Counter(
        (*feed[n].values(), expected[n]["verdict"]) for n in feed.keys() - accepted_ids
    )


def test_purchase_files_ingest_is_idempotent(spark, sample_extract, warehouse):
    records = read_records(sample_extract, PURCHASE_FILES)
    lines = {line["line_id"]: line for line in records if line["line_no"] != 1}
    expected = {
        n: {"line_id": n, **parse_purchase(row["line_text"])}
        for n, row in lines.items()
    }
    for _ in range(2):
        actual = jobs.purchase_files_ingest(
            spark, sample_extract, warehouse.root
        ).collect()
        assert len(actual) == len(expected)
        assert {row.line_id: row.asDict() for row in actual} == expected

    rejected_ids = {n for n, row in expected.items() if row["verdict"] != "accepted"}
    assert warehouse.read(purchase_files.FILE_PURCHASES).count() == len(lines) - len(
        rejected_ids
    )
    assert bag(warehouse.read(purchase_files.QUARANTINED_LINES)) == Counter(
        (*lines[n].values(), expected[n]["verdict"]) for n in rejected_ids
    )


def test_next_load_completes_load_interrupted_after_staging(spark, warehouse):
    first = (1, '{"sale_id":"A"}')
    second = (2, '{"sale_id":"B"}')
    staged_df = till_messages.parse_messages(create_messages_df(spark, [first]))
    warehouse.append(till_messages.MESSAGE_INTAKE, staged_df, "stopped")
    till_messages.load_messages(
        warehouse, create_messages_df(spark, [first, second, second]), "next"
    )
    assert to_sorted_lines(warehouse.read(till_messages.TILL_SALES), "sale_id") == [
        "A",
        "B",
    ]


def assert_proportion(flags, rate: float) -> None:
    """Assert that the number of true flags is within five standard deviations of expected."""
    flags = list(flags)
    assert (
        abs(sum(flags) - rate * len(flags))
        <= 5 * (len(flags) * rate * (1 - rate)) ** 0.5
    )


def assert_uniform(values, labels) -> None:
    values, labels = list(values), list(labels)
    assert set(values) == set(labels)
    for label in labels:
        assert_proportion((value == label for value in values), 1 / len(labels))


def assert_in_past_year(timestamps) -> None:
    minutes = [(EXTRACT_TIME - ts) / timedelta(minutes=1) for ts in timestamps]
    assert all(minute.is_integer() and 0 <= minute < 525_600 for minute in minutes)
    assert_uniform((minute // 52_560 for minute in minutes), range(10))


def test_generated_orders(spark, sample_extract):
    rows = jobs.generate_orders(spark, sample_extract).collect()
    n_orders = len(read_records(sample_extract, RAW_ORDERS))
    assert sorted(r.order_id for r in rows) == [
        f"ORD-{n:06d}" for n in range(1, n_orders + 1)
    ]
    assert {(r.currency, r.ingested_at) for r in rows} == {("GBP", EXTRACT_TIME)}

    assert_proportion((r.customer_id is None for r in rows), 0.03)
    assert_proportion((r.order_date > EXTRACT_TIME for r in rows), 0.02)
    assert_proportion((r.order_status == "UNKNOWN" for r in rows), 0.01)
    assert_proportion((r.total_amount < 0 for r in rows), 0.02)
    assert_proportion(
        (r.customer_id is None and r.total_amount < 0 for r in rows), 0.03 * 0.02
    )

    future_offsets = {
        r.order_date - EXTRACT_TIME for r in rows if r.order_date > EXTRACT_TIME
    }
    assert future_offsets <= {timedelta(days) for days in range(1, 31)}
    assert_in_past_year(r.order_date for r in rows if r.order_date <= EXTRACT_TIME)
    assert all(10 <= r.total_amount < 960 or -510 < r.total_amount <= -10 for r in rows)
    assert {r.customer_id for r in rows} <= {
        None,
        *(f"CUST-{n:05d}" for n in range(1, 5001)),
    }
    assert_uniform((r.store_id for r in rows), (f"STORE-{n:03d}" for n in range(1, 51)))
    assert_uniform((r.payment_method for r in rows), synthetic.PAYMENT_METHODS)
    pairs = [
        (channel, system)
        for channel in synthetic.CHANNELS
        for system in ("SYS_A", "SYS_B")
    ]
    assert_uniform(((r.channel, r.source_system) for r in rows), pairs)


def test_generated_sales(spark, sample_extract):
    rows = jobs.generate_sales(spark, sample_extract).collect()
    n_sales, n_orders = (
        len(read_records(sample_extract, t)) for t in (RAW_SALES, RAW_ORDERS)
    )
    assert sorted(r.sale_id for r in rows) == [
        f"SALE-{n:06d}" for n in range(1, n_sales + 1)
    ]
    assert {int(r.order_id[4:]) for r in rows} <= {999_999, *range(1, n_orders + 1)}
    assert_proportion((r.order_id == "ORD-999999" for r in rows), 0.02)
    assert_uniform((r.category for r in rows), schemas.CATEGORIES)
    assert_uniform((r.region for r in rows), synthetic.REGIONS)
    assert_uniform((r.quantity for r in rows), range(1, 11))
    assert_in_past_year(r.sale_date for r in rows)
    assert (len({r.product_id for r in rows}), len({r.product_name for r in rows})) == (
        500,
        20,
    )
    for row in rows:
        net = row.quantity * row.unit_price * (1 - row.discount_pct / 100)
        assert row.net_amount == net.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert 5 <= row.unit_price < 905 and 0 <= row.discount_pct < 25


def test_generated_purchases(spark, sample_extract):
    rows = jobs.generate_purchases(spark, sample_extract).collect()
    assert len({r.purchase_id for r in rows}) == len(
        read_records(sample_extract, RAW_PURCHASES)
    )
    assert all(None not in r and r.total_cost == r.quantity * r.unit_cost for r in rows)
    assert all(5 <= r.unit_cost < 505 for r in rows)
    assert all(r.actual_delivery <= EXTRACT_TIME + timedelta(21) for r in rows)
    assert_uniform((r.quantity for r in rows), range(10, 110))
    assert_uniform((r.purchase_status for r in rows), schemas.PURCHASE_STATUSES)
    assert_uniform((r.supplier_name for r in rows), synthetic.SUPPLIER_NAMES)
    assert_in_past_year(r.purchase_date for r in rows)


@pytest.mark.parametrize("table", schemas.RAW_TABLES, ids=lambda table: table.name)
def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch, table):
    def generate_rows(seed):
        return bag(
            synthetic.SyntheticExtract(spark, EXTRACT_TIME, 0.02, seed).read(table)
        )

    baseline = generate_rows(seed=1)
    monkeypatch.setattr(parallel, "ROWS_PER_PARTITION", 11)
    assert generate_rows(seed=1) == baseline != generate_rows(seed=2)


@pytest.mark.parametrize(
    ("orders", "orphan"), [(0, "ORD-999999"), (3_000_000, "ORD-3000001")]
)
def test_orphan_order_id_does_not_collide_with_existing_orders(spark, orders, orphan):
    sales_df = synthetic.generate_sales(
        spark, 1000, n_orders=orders, as_of=EXTRACT_TIME
    )
    assert bag(sales_df.select("order_id")).most_common(1)[0][0] == (orphan,)
