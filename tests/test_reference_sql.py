"""Each job against its reference SQL in DuckDB, on two data folders: a
regular scale and a small copy full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tidewater.plans import cars, feeds, graph, purchases, social

CASES = {
    "purchases_daily_total": (purchases.purchases_daily_total, purchases.DAILY_TOTAL_SQL),
    "purchases_sliding_total": (purchases.purchases_sliding_total, purchases.SLIDING_TOTAL_SQL),
    "purchases_item_daily_totals": (purchases.purchases_item_daily_totals, purchases.ITEM_DAILY_TOTALS_SQL),
    "purchases_daily_best_seller": (purchases.purchases_daily_best_seller, purchases.DAILY_BEST_SELLER_SQL),
    "purchases_sliding_best_seller": (purchases.purchases_sliding_best_seller,
                                      purchases.SLIDING_BEST_SELLER_SQL),
    "purchases_latest_by_id": (purchases.purchases_latest_by_id, purchases.LATEST_BY_ID_SQL),
    "purchases_clean_daily_best_seller": (purchases.purchases_clean_daily_best_seller,
                                          purchases.CLEAN_DAILY_BEST_SELLER_SQL),
    "purchases_best_seller_stream": (purchases.purchases_best_seller_stream, purchases.BEST_SELLER_STREAM_SQL),
    "friends_decode_lenient": (feeds.friends_decode_lenient, feeds.FRIENDS_DECODE_SQL),
    "friends_stream_sum_by_age": (feeds.friends_stream_sum_by_age, feeds.FRIENDS_SUM_BY_AGE_SQL),
    "friends_stream_count_by_name": (feeds.friends_stream_count_by_name, feeds.FRIENDS_COUNT_BY_NAME_SQL),
    "friends_stream_agg_generic": (feeds.friends_stream_agg_generic, feeds.FRIENDS_MEAN_BY_AGE_SQL),
    "friends_stream_global_agg": (feeds.friends_stream_global_agg, feeds.FRIENDS_GLOBAL_SQL),
    "friends_stream_join": (feeds.friends_stream_join, feeds.FRIENDS_JOIN_SQL),
    "posts_running_average": (feeds.posts_running_average, feeds.POSTS_RUNNING_AVERAGE_SQL),
    "sessions_last3_stats": (feeds.sessions_last3_stats, feeds.SESSIONS_LAST3_SQL),
    "arrivals_window_rows": (feeds.arrivals_window_rows, feeds.ARRIVALS_WINDOW_ROWS_SQL),
    "arrivals_window_count": (feeds.arrivals_window_count, feeds.ARRIVALS_WINDOW_COUNT_SQL),
    "arrivals_window_sum": (feeds.arrivals_window_sum, feeds.ARRIVALS_WINDOW_SUM_SQL),
    "arrivals_window_sum_by_age": (feeds.arrivals_window_sum_by_age, feeds.ARRIVALS_SUM_BY_AGE_SQL),
    "arrivals_batch_sum_by_age": (feeds.arrivals_batch_sum_by_age, feeds.ARRIVALS_BATCH_SUM_SQL),
    "word_count_running": (feeds.word_count_running, feeds.WORD_COUNT_SQL),
    "lines_to_words": (feeds.lines_to_words, feeds.LINES_TO_WORDS_SQL),
    "friends_total_by_age": (feeds.friends_total_by_age, feeds.FRIENDS_TOTAL_BY_AGE_SQL),
    "ids_dedup_forever": (feeds.ids_dedup_forever, feeds.IDS_DEDUP_FOREVER_SQL),
    "ids_late_rows": (feeds.ids_late_rows, feeds.IDS_LATE_ROWS_SQL),
    "ids_watermark_window_sum": (feeds.ids_watermark_window_sum, feeds.IDS_WINDOW_SUM_SQL),
    "ticks_watermark_window_update": (feeds.ticks_watermark_window_update, feeds.TICKS_WINDOW_UPDATE_SQL),
    "ticks_symbol_window_totals": (feeds.ticks_symbol_window_totals, feeds.TICKS_SYMBOL_TOTALS_SQL),
    "activity_sliding_sorted": (feeds.activity_sliding_sorted, feeds.ACTIVITY_SLIDING_SQL),
    "feed_event_times": (feeds.feed_event_times, feeds.FEED_EVENT_TIMES_SQL),
    "status_unfavorited": (social.status_unfavorited, social.UNFAVORITED_SQL),
    "status_summary_lines": (social.status_summary_lines, social.SUMMARY_LINES_SQL),
    "status_length_summary": (social.status_length_summary, social.LENGTH_SUMMARY_SQL),
    "status_language_sample": (social.status_language_sample, social.LANGUAGE_SAMPLE_SQL),
    "followed_feed": (social.followed_feed, social.FOLLOWED_FEED_SQL),
    "followee_handles": (social.followee_handles, social.FOLLOWEE_HANDLES_SQL),
    "follower_counts": (social.follower_counts, social.FOLLOWER_COUNTS_SQL),
    "statuses_hashtags": (social.statuses_hashtags, social.HASHTAGS_SQL),
    "hashtag_counts_by_language": (social.hashtag_counts_by_language, social.HASHTAGS_BY_LANGUAGE_SQL),
    "status_window_avg_length": (social.status_window_avg_length, social.WINDOW_AVG_LENGTH_SQL),
    "hashtag_trending": (social.hashtag_trending, social.TRENDING_SQL),
    "cars_powerful_by_origin": (cars.cars_powerful_by_origin, cars.POWERFUL_BY_ORIGIN_SQL),
    "cars_name_messages": (cars.cars_name_messages, cars.NAME_MESSAGES_SQL),
    "purchases_late_arrivals": (purchases.purchases_late_arrivals, purchases.LATE_ARRIVALS_SQL),
    "status_author_drift": (social.status_author_drift, social.AUTHOR_DRIFT_SQL),
    "mutual_follows": (social.mutual_follows, social.MUTUAL_FOLLOWS_SQL),
    "retweeted_accounts": (social.retweeted_accounts, social.RETWEETED_ACCOUNTS_SQL),
    "home_timelines": (graph.home_timelines, graph.HOME_TIMELINES_SQL),
    "follow_suggestions": (graph.follow_suggestions, graph.FOLLOW_SUGGESTIONS_SQL),
    "status_reach_daily": (graph.status_reach_daily, graph.STATUS_REACH_DAILY_SQL),
    "purchases_item_trend": (purchases.purchases_item_trend, purchases.ITEM_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    got = job(spark, d)
    con = duck(d)
    want = con.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns]
    assert_same_rows(got.collect(), want.fetchall())
