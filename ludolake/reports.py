"""Registry of reports, audits and models, keyed by name. Each takes a SparkSession and a source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludolake.analytics import (
    catalogue,
    corrected_marts,
    libraries,
    networks,
    pricing,
    releases,
    reviews,
    sketches,
)
from ludolake.incremental import delivered_changes, overview_impact
from ludolake.ml import classifiers, recommender, segments, topics
from ludolake.plans import dimensions
from ludolake.quality import bronze_audits, drift, matching, rejects
from ludolake.sources.datasets import Source

Report = Callable[[SparkSession, Source], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        dimensions.game_dimension,
        bronze_audits.key_duplicate_audit,
        bronze_audits.orphan_reference_audit,
        bronze_audits.bronze_column_profile,
        bronze_audits.late_review_audit,
        rejects.silver_reject_reasons,
        rejects.csv_file_validation,
        rejects.delivery_load_blockers,
        drift.delivery_drift_audit,
        matching.name_match_audit,
        matching.fuzzy_title_match,
        matching.overview_coverage_funnel,
        matching.cross_source_review_overlap,
        delivered_changes.library_change_feed,
        delivered_changes.player_country_history,
        overview_impact.overview_delivery_impact,
        corrected_marts.overview_corrected,
        corrected_marts.genre_performance_corrected,
        catalogue.game_attribute_bridge,
        catalogue.publisher_scorecard,
        catalogue.language_support_gap,
        catalogue.top_games_per_genre,
        catalogue.store_rating_vs_reviews,
        libraries.game_ownership,
        libraries.player_library_value,
        libraries.games_owned_together,
        libraries.frequent_game_bundles,
        libraries.country_genre_preference,
        pricing.regional_price_index,
        pricing.price_at_review_time,
        pricing.discount_review_lift,
        pricing.sale_calendar,
        pricing.price_crawl_gaps,
        releases.launch_curve,
        releases.early_access_shift,
        releases.system_requirements_trend,
        reviews.unified_reviews,
        reviews.monthly_game_sentiment,
        reviews.review_bomb_days,
        reviews.repeat_review_bombers,
        reviews.most_helpful_reviews,
        reviews.review_segment_cube,
        reviews.playtime_quantiles,
        reviews.reviewer_cohort_retention,
        reviews.review_terms_by_verdict,
        networks.game_journey_rank,
        networks.studio_groups,
        networks.game_communities,
        networks.bias_adjusted_game_scores,
        sketches.approx_players_per_game,
        sketches.approx_players_per_genre,
        sketches.approx_rolling_reviewers,
        sketches.approx_playtime_quantiles,
        sketches.approx_most_owned_games,
        sketches.approx_genre_audience_overlap,
        classifiers.review_verdict_classifier,
        classifiers.helpful_review_model,
        classifiers.genre_from_description,
        recommender.library_recommender,
        segments.player_segments,
        topics.review_topics,
    )
}
