"""Test the models for holdout accuracy, data leakage and prediction coverage."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, when, year

from tests.support import (
    to_sorted_lines,
    bag,
    read_records,
    query_shared_cte,
    create_table_df,
)
from tillhouse.models import jobs, recommendations
from tillhouse.models.anomalies import order_anomaly_scores
from tillhouse.models.categories import product_category_model
from tillhouse.models.customers import customer_segments, repeat_order_model
from tillhouse.models.deliveries import delivery_days_model
from tillhouse.models.demand import store_demand_forecast
from tillhouse.quality.cleanse import booked_orders
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import CATEGORIES, RAW_ORDERS, RAW_PURCHASES, RAW_SALES

APRIL = datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def read(spark, sample_extract):
    return Extract(spark, sample_extract).read


@pytest.fixture(scope="module")
def orders_by_customer(sample_extract) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for order in query_shared_cte(sample_extract, "booked_orders"):
        grouped[order["customer_id"]].append(order)
    return grouped


@pytest.mark.parametrize(
    "job",
    [
        jobs.customer_segments,
        jobs.repeat_order_model,
        jobs.delivery_days_model,
        jobs.store_demand_forecast,
        jobs.product_recommendations,
        jobs.product_category_model,
        jobs.order_anomaly_scores,
    ],
)
def test_models_handle_edge_cases_and_empty_input(
    spark, awkward_extract, empty_extract, job
):
    predictions = [row[-1] for row in job(spark, awkward_extract).collect()]
    assert predictions and None not in predictions
    assert all(
        0 <= value < math.inf for value in predictions if isinstance(value, float)
    )
    assert job(spark, empty_extract).isEmpty()


def test_segments_are_compact_clusters_labelled_by_spend(
    spark, sample_extract, orders_by_customer
):
    rows = jobs.customer_segments(spark, sample_extract).collect()
    assert {row[0]: row[1:4] for row in rows} == {
        customer: (
            (
                EXTRACT_TIME.date()
                - max(order["order_date"] for order in orders).date()
            ).days,
            len(orders),
            sum(order["total_amount"] for order in orders),
        )
        for customer, orders in orders_by_customer.items()
    }

    points = np.log(
        [[1 + r.recency_days, r.total_orders, 1 + float(r.total_spend)] for r in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array(
        [["Premium", "Standard", "Basic"].index(row.segment) for row in rows]
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert centroids[0, 2] > centroids[1, 2] > centroids[2, 2]
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_identical_customers_share_one_segment(spark):
    rows = [
        dict(customer_id=f"C{n}", order_date="2025-01-01", total_amount="0")
        for n in range(4)
    ]
    segments = customer_segments(create_table_df(spark, RAW_ORDERS, rows), EXTRACT_TIME)
    assert to_sorted_lines(segments, "segment") == ["Premium"] * 4


def test_repeat_order_model_auc_and_calibration(
    spark, sample_extract, orders_by_customer
):
    rows = jobs.repeat_order_model(spark, sample_extract).collect()
    order_times = {
        c: [o["order_date"] for o in orders] for c, orders in orders_by_customer.items()
    }
    horizon_end = APRIL + timedelta(90)
    assert {row[0]: row[1:3] for row in rows} == {
        customer: (
            sum(ts < APRIL for ts in times),
            any(APRIL <= ts < horizon_end for ts in times),
        )
        for customer, times in order_times.items()
        if min(times) < APRIL
    }

    positives, negatives = (
        np.array([r[3] for r in rows if r[2] == y]) for y in (True, False)
    )
    area_under_roc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert area_under_roc >= 0.78
    assert fmean(r.probability for r in rows) == pytest.approx(
        len(positives) / len(rows), abs=0.1
    )


def test_repeat_order_model_auc_and_calibration_with_short_history(spark, data_dir):
    orders = booked_orders(
        Extract(spark, data_dir / "sf0.1").read(RAW_ORDERS), EXTRACT_TIME
    )
    rows = repeat_order_model(
        orders.filter(year("order_date") == 2025), APRIL.date()
    ).collect()
    positives, negatives = (
        np.array([r[3] for r in rows if r[2] == y]) for y in (True, False)
    )
    # Expect a lower AUC: long inactivity, usually the best predictor, cannot appear in 90 days.
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.62
    assert fmean(r.probability for r in rows) == pytest.approx(
        len(positives) / len(rows), abs=0.1
    )


def test_repeat_order_model_does_not_leak_future_orders(read):
    orders = booked_orders(read(RAW_ORDERS), EXTRACT_TIME)
    with_future, without_future = (
        dict(
            repeat_order_model(df, APRIL.date())
            .select("customer_id", "probability")
            .collect()
        )
        for df in (orders, orders.filter("order_date < DATE '2025-04-01'"))
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_delivery_days_model_beats_median_baseline(spark, sample_extract):
    train_days, test_days = [], []
    for row in read_records(sample_extract, RAW_PURCHASES):
        ordered_at = row["purchase_date"]
        delivered_at = row["actual_delivery"]
        if row["purchase_status"] == "DELIVERED" and ordered_at and delivered_at:
            days = (delivered_at.date() - ordered_at.date()).days
            if days >= 0:
                (train_days if ordered_at.year < 2025 else test_days).append(days)
    median_days = median(train_days)

    rows = jobs.delivery_days_model(spark, sample_extract).collect()
    assert sorted(row.delivery_days for row in rows) == sorted(test_days)
    mae = fmean(abs(row.predicted_days - row.delivery_days) for row in rows)
    assert mae <= 0.75 * fmean(abs(median_days - row.delivery_days) for row in rows)


def test_delivery_days_model_avoids_label_leakage_and_handles_cold_start(read):
    purchases = read(RAW_PURCHASES)
    cutoff = date(2025, 1, 1)
    is_holdout = year("purchase_date") >= 2025
    delivered_at = col("actual_delivery")
    should_delay = is_holdout & (delivered_at > col("purchase_date"))
    delay = when(should_delay, timedelta(30)).otherwise(timedelta(0))
    original_predictions, delayed_predictions = (
        bag(delivery_days_model(df, cutoff).select("purchase_id", "predicted_days"))
        for df in (
            purchases,
            purchases.withColumn("actual_delivery", delivered_at + delay),
        )
    )
    assert original_predictions == delayed_predictions
    cold_start_df = delivery_days_model(purchases.filter(is_holdout), cutoff)
    assert (
        cold_start_df.filter("predicted_days >= 0").count()
        == original_predictions.total()
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_extract):
    units = Counter()
    for line in read_records(sample_extract, RAW_SALES):
        if (
            line["store_id"] is not None
            and line["sale_date"]
            and (line["quantity"] or 0) > 0
        ):
            units[line["store_id"], line["sale_date"].date()] += line["quantity"]
    start = date(2025, 6, 2)
    days = [(start + timedelta(n), start + timedelta(n % 7 - 7)) for n in range(28)]

    rows = jobs.store_demand_forecast(spark, sample_extract).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (store, day, units[store, day], units[store, baseline_day])
        for store in {store for store, day in units if day < start}
        for day, baseline_day in days
    )
    squared_error = sum((row.forecast_units - row.actual_units) ** 2 for row in rows)
    assert squared_error <= 0.85 * sum(
        (row.baseline_units - row.actual_units) ** 2 for row in rows
    )


def test_demand_forecast_does_not_leak_future_sales(read):
    sales = read(RAW_SALES)
    with_future, without_future = (
        bag(store_demand_forecast(df, date(2025, 6, 2)).drop("actual_units"))
        for df in (sales, sales.filter("sale_date < DATE '2025-06-02'"))
    )
    assert with_future == without_future


def test_category_model_holdout_accuracy(spark, sample_extract):
    names = defaultdict(Counter)
    categories = defaultdict(Counter)
    for line in read_records(sample_extract, RAW_SALES):
        names[line["product_id"]].update({line["product_name"]} - {None})
        categories[line["product_id"]].update({line["category"]} & set(CATEGORIES))

    def mode(counts):
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    rows = jobs.product_category_model(spark, sample_extract).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (
            product,
            mode(names[product]),
            mode(categories[product]),
            product.endswith(("0", "5")),
        )
        for product in names.keys() - {None}
    )
    assert {row.predicted_category for row in rows} == set(CATEGORIES)
    holdout_rows = [row for row in rows if row.held_out and None not in row]
    assert (
        fmean(row.predicted_category == row.known_category for row in holdout_rows)
        >= 0.75
    )


def test_category_model_does_not_leak_holdout_labels(read):
    sales = read(RAW_SALES)
    masked = when(col("product_id").rlike("[05]$"), "Storage").otherwise(
        col("category")
    )
    original_predictions, masked_predictions = (
        bag(product_category_model(df).select("product_id", "predicted_category"))
        for df in (sales, sales.withColumn("category", masked))
    )
    assert original_predictions == masked_predictions


@pytest.fixture(scope="module", params=["sample_extract", "awkward_extract"])
def recommended(spark, request) -> tuple[list[dict], dict[str, list]]:
    """Return an extract's dated booked lines and each customer's recommendations sorted by rank."""
    source = request.getfixturevalue(request.param)
    recs = defaultdict(list)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(recommendations, "BASKETS_PER_SALT", 25)
        for row in (
            jobs.product_recommendations(spark, source).orderBy("rec_rank").collect()
        ):
            recs[row.customer_id].append(row)
    return [
        line for line in query_shared_cte(source, "booked_lines") if line["sale_date"]
    ], recs


def test_recommendations_are_exact_top_k_of_unpurchased_products(recommended):
    lines, recs = recommended
    train = [line for line in lines if line["sale_date"] < APRIL]
    interactions = {
        (line["customer_id"], line["order_id"], line["product_id"]) for line in train
    }
    order_ids = defaultdict(set)
    counts_by_customer = defaultdict(Counter)
    for customer, order, product in interactions:
        order_ids[product].add(order)
        counts_by_customer[customer][product] += 1

    products = sorted(order_ids)
    cooccurrence = np.array(
        [[len(order_ids[a] & order_ids[b]) for b in products] for a in products]
    )
    above_chance = np.maximum(cooccurrence - recommendations.CHANCE_BASKET_COUNT, 0)
    confidence = above_chance / (
        cooccurrence.diagonal()[:, None] + recommendations.PRIOR_BASKETS
    )
    popularity = cooccurrence.diagonal() / len({order for _, order, _ in interactions})
    affinity = popularity + recommendations.PERSONAL_WEIGHT * confidence

    assert set(recs) <= set(counts_by_customer)
    for customer, counts in counts_by_customer.items():
        weighted_scores = [
            math.sqrt(n) * affinity[products.index(p)] for p, n in counts.items()
        ]
        scores = np.max(weighted_scores, axis=0)
        candidates = {
            p: s for p, s in zip(products, scores, strict=True) if p not in counts
        }
        top_scores = sorted(candidates.values(), reverse=True)[:10]
        actual = recs.get(customer, [])
        assert [row.rec_rank for row in actual] == list(range(1, len(top_scores) + 1))
        assert len({row.product_id for row in actual}) == len(top_scores)
        assert [row.score for row in actual] == pytest.approx(top_scores)
        assert [candidates[row.product_id] for row in actual] == pytest.approx(
            top_scores
        )


def test_candidates_are_shuffled_as_arrays_except_for_skewed_customers(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(recommendations, "MOST_HELD_IN_ONE_TASK", 2)
    baskets = {"few": "a", "many": "acd", "x": "ab", "y": "ab", "z": "ab", "other": "e"}
    orders = [dict(order_id=name, customer_id=name) for name in baskets]
    line = dict(store_id="S", quantity=1, net_amount="1", sale_date="2025-03-01")
    lines = [
        line | dict(order_id=o, product_id=p)
        for o, basket in baskets.items()
        for p in basket
    ]
    result = recommendations.product_recommendations(
        create_table_df(spark, RAW_ORDERS, orders),
        create_table_df(spark, RAW_SALES, lines),
        APRIL.date(),
    )
    result.explain("formatted")
    shuffle_pattern = (
        r"listed#\d+\]\nArguments: hashpartitioning\(customer_id#\d+, \d+\)"
    )
    assert re.search(shuffle_pattern, capsys.readouterr().out)

    rows = sorted(result.collect())
    for customer, expected in {"few": "bcde", "many": "be"}.items():
        customer_rows = [row for row in rows if row.customer_id == customer]
        scores = [3 / 6 + 0.5 * 1 / 15] + [1 / 6] * (len(expected) - 1)
        assert [row.product_id for row in customer_rows] == list(expected)
        assert [row.score for row in customer_rows] == pytest.approx(scores)


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    train, test = defaultdict(set), defaultdict(set)
    for line in query_shared_cte(source, "booked_lines"):
        if line["sale_date"]:
            split = train if line["sale_date"] < APRIL else test
            split[line["customer_id"]].add(line["product_id"])
    buyer_counts = Counter(product for seen in train.values() for product in seen)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not test[customer].isdisjoint(
            [p for p in ranking[: len(seen) + 10] if p not in seen][:10]
        )
        for customer, seen in train.items()
    )

    rows = jobs.product_recommendations(spark, source).collect()
    hits = len(
        {row.customer_id for row in rows if row.product_id in test[row.customer_id]}
    )
    assert hits > 1.25 * baseline_hits


def test_each_anomaly_type_is_flagged_with_correct_reason(spark):
    # (customer ID, order total, net amount of the order's only line, quantity)
    typical_orders = [(f"C{n}", 20 + 10 * n, 20 + 10 * n, 2) for n in range(20)]
    cases = {f"usual {n}": order for n, order in enumerate(typical_orders * 30)}
    cases |= {f"trade {n}": ("trade", 400, 400, 2) for n in range(40)}
    anomalies = {
        "total_for_customer": ("C0", 400, 400, 2),
        "total_for_lines": ("C5", 70, 7, 2),
        "units_for_store": ("C6", 80, 80, 90),
    }
    header = dict(store_id="S", order_status="SHIPPED", order_date="2025-01-01")
    orders, lines = [], []
    for name, (customer, total, amount, units) in (cases | anomalies).items():
        orders.append(
            {**header, "order_id": name, "customer_id": customer, "total_amount": total}
        )
        lines.append(
            dict(sale_id=name, order_id=name, net_amount=amount, quantity=units)
        )
    lines[0] |= dict(net_amount="0", unit_price="10", discount_pct="0")
    unscored = [{**orders[0], "order_id": "twice"}] * 2 + [
        {**header, "order_id": "no customer"}
    ]

    tables = create_table_df(spark, RAW_ORDERS, orders + unscored), create_table_df(
        spark, RAW_SALES, lines
    )
    scores = order_anomaly_scores(*tables, EXTRACT_TIME)
    assert scores.count() == len(orders)
    flagged = to_sorted_lines(scores.filter("needs_check"), "order_id", "main_reason")
    assert flagged == [f"{name} {name}" for name in anomalies]


def test_totals_inflated_100x_are_flagged_as_anomalies(read):
    # Corrupt about one total in 200 to simulate a dropped decimal point.
    is_corrupt = crc32("order_id") % 200 == 0
    factor = when(is_corrupt, 100).otherwise(1)
    orders = read(RAW_ORDERS).withColumn("total_amount", col("total_amount") * factor)
    scores = order_anomaly_scores(orders, read(RAW_SALES), EXTRACT_TIME)
    flag_rate = dict(
        scores.groupBy(is_corrupt).agg(avg(col("needs_check").cast("int"))).collect()
    )
    assert flag_rate[True] > 0.9 and flag_rate[False] < 0.02
