"""Physical plan checks: batch pipelines stay in the JVM, filters and column
selections reach the Parquet scan, and aggregates combine before shuffling."""

from logweave.plans import choices, ledger, logs, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_pipelines_run_no_python(spark, sf001):
    for df in (
        words.word_count(spark, sf001),
        choices.favourite_choice_counts(spark, sf001),
        ledger.account_balances(spark, sf001),
        logs.uppercase_records(spark, sf001),
    ):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_word_count_reads_only_values_and_combines_early(spark, sf001):
    text = plan(words.word_count(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in text
    assert "partial_count" in text


def test_topic_and_time_filters_reach_the_scan(spark, sf001):
    assert "PushedFilters: [In(topic" in plan(logs.subscribe_topics(spark, sf001))
    text = plan(ledger.account_balances_as_of(spark, sf001))
    assert "LessThan(timestamp" in text


def test_hot_keys_limit_ranks_before_the_shuffle(spark, sf001):
    text = plan(logs.hot_keys(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_balances_parse_payloads_once(spark, sf001):
    text = plan(ledger.account_balances(spark, sf001))
    assert text.count("from_json") == 1
