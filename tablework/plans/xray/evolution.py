"""Evolutionary hyperparameter search: each generation mutates one hyperparameter of the best run so far."""

import random
from dataclasses import asdict, astuple, replace

from pyspark.sql import DataFrame

from tablework.models.network import TrainingConfig
from tablework.plans.xray.training import (
    INPUT_SIZE,
    SEED,
    get_best_epoch,
    fit,
    load_network,
    save_network,
    prepare_training_data,
)
from tablework.sources.csv_files import read_csv
from tablework.sources.run_log import log_runs
from tablework.sources.tables import create_local_dataframe
from tablework.sources.versions import get_latest_version

LOG_SCHEMA = (
    "generation int, mutation string, val_auc double, improved boolean, learning_rate double, "
    "weight_decay double, batches int, dropout double, optimizer string, scheduler string, "
    "hidden_layers int, hidden_width int"
)

# Candidate values for each hyperparameter. The learning rate is instead scaled by a factor and clamped.
SEARCH_SPACE = {
    "weight_decay": (0.0, 1e-5, 1e-4, 1e-3, 1e-2),
    "batches": (4, 8, 12, 16),
    "dropout": (0.0, 0.05, 0.1, 0.15, 0.2),
    "optimizer": ("adam", "adamw"),
    "scheduler": ("none", "cosine", "plateau"),
    "hidden_layers": (1, 2, 3),
    "hidden_width": (16, 32, 64, 128),
}
LEARNING_RATE_FACTORS = (0.4, 0.6, 0.8, 1.25, 1.5, 2.5)
LOWEST_RATE, HIGHEST_RATE = 1e-5, 1e-1


def mutate(config: TrainingConfig, rng: random.Random) -> tuple[str, TrainingConfig]:
    """Change one randomly chosen hyperparameter and return its name and the new config."""
    learning_rates = [
        min(max(config.learning_rate * factor, LOWEST_RATE), HIGHEST_RATE)
        for factor in LEARNING_RATE_FACTORS
    ]
    name, values = rng.choice(
        [("learning_rate", learning_rates), *SEARCH_SPACE.items()]
    )
    candidates = [value for value in values if value != getattr(config, name)]
    return name, replace(config, **{name: rng.choice(candidates)})


def run_evolutionary_search(
    manifest: DataFrame,
    pixel_store_path: str,
    search_path: str,
    generations: int = 5,
    epochs: int = 3,
    size: int = INPUT_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Run experiments until the log has ``generations`` rows, and return the log.

    The log is the search's only state and each mutation is seeded by its generation. An interrupted search
    therefore selects the same experiment on restart and resumes it from its last epoch checkpoint. The best
    network across all experiments is saved to ``search_path/best``.
    """
    spark = manifest.sparkSession
    log_path = f"{search_path}/log"

    def read_log() -> DataFrame:
        version_path = get_latest_version(spark, log_path)
        return (
            read_csv(spark, version_path, LOG_SCHEMA)
            if version_path
            else create_local_dataframe(spark, [], LOG_SCHEMA)
        )

    with prepare_training_data(manifest, pixel_store_path, size) as data:
        while len(experiments := read_log().collect()) < generations:
            generation = len(experiments) + 1
            best_run = max(
                (experiment for experiment in experiments if experiment.improved),
                default=None,
            )
            if best_run is None:
                mutation, config = "baseline", TrainingConfig()
            else:
                best_config = TrainingConfig(
                    **{name: best_run[name] for name in asdict(TrainingConfig())}
                )
                mutation, config = mutate(
                    best_config, random.Random(f"{seed}/{generation}")
                )

            run_path = f"{search_path}/generation-{generation:04d}"
            auc = get_best_epoch(
                fit(data, run_path, config, epochs, patience=epochs)
            ).val_auc
            improved = best_run is None or auc > best_run.val_auc
            if improved:
                metadata = {
                    "settings": asdict(config),
                    "generation": generation,
                    "val_auc": auc,
                }
                save_network(
                    spark,
                    f"{search_path}/best",
                    load_network(spark, f"{run_path}/best"),
                    metadata,
                )
            experiment = (generation, mutation, auc, improved, *astuple(config))
            log_runs(create_local_dataframe(spark, [experiment], LOG_SCHEMA), log_path)
    return read_log()
