"""Jobs that train a warehouse's match model on `match_labels`, save it and apply it."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.learning import model
from rosterfold.learning.evidence import MatchProfiles
from rosterfold.learning.labels import PAIR_KEY, get_latest_labels, split_by_time
from rosterfold.operators.members import is_pending, get_pending_members
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import AGENTS, MATCH_LABELS, MEMBERS
from rosterfold.sources.editions import get_current_version, new_edition
from rosterfold.sources.warehouse import Snapshot, Warehouse

_MODEL_FOLDER = "match_model"


def train_model(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Fit and save a model on pairs labelled before `cutoff`, and return the scored holdout set."""
    snapshot = warehouse.snapshot()
    training, holdout = split_by_time(
        get_latest_labels(snapshot.read(MATCH_LABELS)), cutoff
    )
    profiles = _build_profiles(snapshot, with_backlog=False)
    fitted_model = model.train(profiles.with_evidence(training))
    with new_edition(
        warehouse.spark, f"{warehouse.root}/{_MODEL_FOLDER}"
    ) as model_path:
        fitted_model.save(model_path)
    scored = model.predict(fitted_model, profiles.with_evidence(holdout))
    return scored.select(*PAIR_KEY, "same_person", "match_probability")


def match_with_saved_model(warehouse: Warehouse) -> DataFrame:
    """Return the most likely agent for each pending member, using the latest saved model."""
    model_path = get_current_version(
        warehouse.spark, f"{warehouse.root}/{_MODEL_FOLDER}"
    )
    snapshot = warehouse.snapshot()
    profiles = MatchProfiles.of(
        get_pending_members(snapshot.read(MEMBERS)), snapshot.read(AGENTS)
    )
    return model.match_members(LogisticRegressionModel.load(model_path), profiles)


def train_and_match(snapshot: Snapshot, cutoff: datetime) -> DataFrame:
    """Train a model and match pending members, profiling the agents once and saving nothing."""
    training, _ = split_by_time(get_latest_labels(snapshot.read(MATCH_LABELS)), cutoff)
    profiles = _build_profiles(snapshot, with_backlog=True)
    fitted_model = model.train(profiles.with_evidence(training))
    return model.match_members(
        fitted_model, profiles.only(get_pending_members(snapshot.read(MEMBERS)))
    )


def next_pairs_to_label(snapshot: Snapshot, budget: int) -> DataFrame:
    """Select the most informative unlabelled pairs, using a model trained on all labels.

    Every member, processed or not, is paired with all its candidate agents, not just the best one.
    """
    labels = snapshot.read(MATCH_LABELS)
    profiles = MatchProfiles.of(snapshot.read(MEMBERS), snapshot.read(AGENTS))
    examples = materialize(profiles.with_evidence(get_latest_labels(labels)))
    unlabelled_pairs = (
        profiles.contenders().distinct().join(labels, list(PAIR_KEY), "left_anti")
    )
    scored = model.predict(
        model.train(examples), profiles.with_evidence(unlabelled_pairs)
    )
    return model.select_pairs_to_label(scored, examples, budget)


def _build_profiles(snapshot: Snapshot, with_backlog: bool) -> MatchProfiles:
    """Build profiles for all agents and labelled members, optionally including pending members."""
    labelled = snapshot.read(MATCH_LABELS).selectExpr(
        "member_id AS id", "true AS labelled"
    )
    members = snapshot.read(MEMBERS).join(labelled.distinct(), "id", "left")
    member_filter = F.col("labelled") | (is_pending() & with_backlog)
    return MatchProfiles.of(members.where(member_filter), snapshot.read(AGENTS))
