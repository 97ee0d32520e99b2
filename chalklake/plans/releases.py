"""Jobs that track schools and facts across releases and revisions."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.analysis import identity, linkage, releases
from chalklake.layers import revisions
from chalklake.models import forecast
from chalklake.plans import inputs
from chalklake.schema import CHANGE, DISTRICT, FACT_KEY, LABEL, SCORE


def _load_releases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.prior_silver(spark, data_dir), inputs.silver_with_duplicates(
        spark, data_dir
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts added, removed or relabelled since the prior release."""
    return releases.release_diff(*_load_releases(spark, data_dir))


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise school transitions between red, good and other labels since the prior release, per indicator."""
    return releases.label_transitions(*_load_releases(spark, data_dir))


def district_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each district's good-label share and national rank since the prior release."""
    prior_df = inputs.prior_silver(spark, data_dir)
    current_df = inputs.silver(spark, data_dir, DISTRICT, LABEL)
    return releases.district_rank_shift(prior_df, current_df)


def change_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools whose reported year-over-year changes contradict their scores in the two releases."""
    prior_df = inputs.prior_silver(spark, data_dir)
    current_df = inputs.silver(spark, data_dir, *FACT_KEY, SCORE, CHANGE)
    return releases.change_contradictions(prior_df, current_df)


def red_label_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the prior release to predict each fact's risk of a red label in the current release."""
    return forecast.red_label_forecast(*_load_releases(spark, data_dir))


def school_name_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link schools without a code across the two releases by name similarity, region and type."""
    return linkage.link_uncoded_schools(*_load_releases(spark, data_dir))


def school_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that identify the same school, resolving name and code changes transitively."""
    loaders = (inputs.bronze, inputs.prior_silver, inputs.revisions)
    return identity.identity_groups([loader(spark, data_dir) for loader in loaders])


def slipped_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schools listed under another school's code in the prior release, with their correct codes."""
    return identity.find_reassigned_codes(*_load_releases(spark, data_dir))


def revision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each province's revisions mostly upgrade labels, downgrade them, or add and withdraw facts."""
    return releases.revision_outcomes(
        inputs.silver_with_duplicates(spark, data_dir),
        inputs.revisions(spark, data_dir),
    )


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fact's label history from its revisions, with validity periods (SCD Type 2)."""
    return revisions.label_history(inputs.revisions(spark, data_dir))
