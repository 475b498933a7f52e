"""Registry of named queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame."""

from forecourt.jobs import (
    auditing,
    curating,
    deleting,
    features,
    indexing,
    ingesting,
    refreshing,
    scraping,
    setup,
    splitting,
)
from forecourt.learning import classification, segments
from forecourt.plans import (
    crawl,
    equipment,
    names,
    quality,
    reports,
    similarity,
    sketches,
)
from forecourt.streaming import pages, summaries

QUERIES = {
    query.__name__: query
    for query in (
        reports.listings_full,
        reports.avg_price_make_year,
        reports.listing_overview,
        reports.top_makes,
        reports.price_buckets,
        reports.segment_search,
        reports.mileage_metrics,
        reports.top_per_make,
        reports.price_trend,
        reports.premium_makes,
        reports.build_partitioned_fact,
        reports.make_prices_for_years,
        reports.segment_summary,
        scraping.scrape_index_cards,
        scraping.scrape_advert_feed,
        scraping.clean_advert_records,
        scraping.rejected_records,
        splitting.split_wide_csv,
        setup.create_listing_store,
        ingesting.ingest_pages_to_store,
        ingesting.ingest_wide_csv_to_store,
        curating.build_curated_listings,
        deleting.delete_removed_listings,
        deleting.delete_features,
        refreshing.upsert_latest_pricing,
        refreshing.refresh_fact_partitions,
        features.build_features,
        features.build_listing_features,
        auditing.audit_store_integrity,
        indexing.write_lookup_layouts,
        crawl.extract_raw_records,
        crawl.extract_page_attributes,
        crawl.extract_detail_links,
        crawl.extract_next_links,
        crawl.crawl_frontier,
        crawl.card_detail_price_check,
        crawl.follow_pagination,
        crawl.card_prices_by_address,
        crawl.crawl_health,
        quality.field_fill_by_day,
        quality.wide_column_profile,
        quality.currency_mix,
        equipment.feature_price_premium,
        equipment.feature_pairs,
        equipment.frequent_feature_sets,
        equipment.faceted_feature_search,
        names.make_spelling_map,
        names.unify_model_names,
        similarity.repost_clusters,
        similarity.approx_similar_listings,
        sketches.approx_distinct_listings,
        sketches.approx_price_quantiles,
        sketches.approx_frequent_models,
        sketches.approx_known_url_filter,
        pages.stream_pages_to_store,
        pages.stream_link_fetch_delay,
        summaries.stream_hourly_outcomes,
        summaries.stream_listing_spells,
        summaries.stream_make_year_prices,
        classification.impute_body_type,
        classification.learn_price_cut_risk,
        segments.learn_market_segments,
    )
}
