"""Train, tune and persist the rating model, and build recommendation lists from its vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marquee import tables
from marquee.operators import als, evaluation, ratings, vectors
from marquee.operators.joins import join_dimension, semi_join
from marquee.operators.ranking import pack_lists
from marquee.operators.ridge import Hyperparameters
from marquee.session import CheckpointManager, checkpoint
from marquee.sources.store import Store, Update

# Metadata keys for the settings of the trained and deployed models.
MODEL_SETTINGS = "model_settings"
DEPLOYED_SETTINGS = "deployed_settings"

# Metadata key for the number of warm-start iterations completed since the last deployment.
WARM_ITERATIONS = "warm_start_iterations"

WARM_USERS = tables.MODEL_USERS.owned_by("warm")
WARM_MOVIES = tables.MODEL_MOVIES.owned_by("warm")


def read_deployed_hyperparameters(store: Store) -> Hyperparameters:
    """Return the deployed model's number of latent factors and regularization parameter."""
    settings = store.note(DEPLOYED_SETTINGS)
    return (
        Hyperparameters(settings["factors"], settings["reg"])
        if settings
        else Hyperparameters(vectors.DEPLOYED_FACTORS)
    )


def read_deployed_movie_vectors(store: Store) -> DataFrame:
    """Read the deployed model's valid movie vectors."""
    return vectors.filter_valid_vectors(
        store.read(tables.MOVIE_FACTORS), read_deployed_hyperparameters(store).factors
    )


def read_deployed_model(store: Store) -> als.Model:
    """Read the deployed model, keeping only valid user and movie vectors."""
    user_vectors = vectors.filter_valid_vectors(
        store.read(tables.USER_FACTORS), read_deployed_hyperparameters(store).factors
    )
    return als.Model(user_vectors, read_deployed_movie_vectors(store))


def deploy_trained_model(store: Store) -> None:
    """Deploy the stored trained model for serving."""
    _deploy(store, read_trained_model(store), store.note(MODEL_SETTINGS))


def deploy_warm_model(store: Store) -> None:
    """Deploy the vectors from the last completed ``warm_start`` iteration."""
    if not store.note(WARM_ITERATIONS):
        raise LookupError("No warm start has run since the last deployment.")
    _deploy(
        store,
        als.Model(store.read(WARM_USERS), store.read(WARM_MOVIES)),
        read_deployed_hyperparameters(store)._asdict(),
    )


def _deploy(store: Store, model: als.Model, settings: dict) -> None:
    with store.update() as update:
        update.replace(tables.USER_FACTORS, model.users)
        update.replace(tables.MOVIE_FACTORS, model.movies)
        update.note(DEPLOYED_SETTINGS, settings)
        update.note(WARM_ITERATIONS, 0)


def read_trained_model(store: Store) -> als.Model:
    """Read the model saved by ``train_model``. Its settings are under the ``MODEL_SETTINGS`` metadata key."""
    return als.Model(store.read(tables.MODEL_USERS), store.read(tables.MODEL_MOVIES))


def write_model(
    update: Update,
    history: DataFrame,
    params: Hyperparameters,
    iterations: int,
    seed: int,
) -> als.Model:
    """Train on ``history``, and replace the stored model and its settings."""
    model = als.train(ratings.filter_finite_scores(history), params, iterations, seed)
    update.replace(tables.MODEL_USERS, model.users)
    update.replace(tables.MODEL_MOVIES, model.movies)
    update.note(
        MODEL_SETTINGS, params._asdict() | {"iterations": iterations, "seed": seed}
    )
    return model


def train_model(
    store: Store,
    params: Hyperparameters = Hyperparameters(),
    iterations: int = als.ITERATIONS,
    seed: int = 0,
) -> None:
    """Train on all stored ratings and persist the model for inference in later runs."""
    with store.update() as update:
        write_model(update, store.read(tables.RATINGS), params, iterations, seed)


def write_user_lists(
    update: Update, model: als.Model, k: int = vectors.USER_LIST_LENGTH
) -> None:
    """Overwrite every user's top-k recommendations. Already rated movies are not excluded, and a list may be empty."""
    update.replace(tables.USER_LISTS, vectors.compute_top_k_lists(*model, k))


def write_movie_lists(update: Update, movie_vectors: DataFrame) -> None:
    """Overwrite every movie's full list of similar movies, in the format read by ``read_movie_lists``."""
    update.replace(
        tables.MOVIE_LISTS,
        vectors.build_neighbor_segments(movie_vectors, movie_vectors),
    )


def read_movie_lists(store: Store, source_movies: DataFrame) -> DataFrame:
    """Return ``(src_mid, mid, score)`` for all stored neighbors of each movie in ``source_movies (mid)``.

    If ``source_movies`` has a ``num`` column, neighbors beyond the top ``num`` may be omitted.
    """
    source_movies = source_movies.withColumnRenamed("mid", "src_mid")
    segments = semi_join(store.read(tables.MOVIE_LISTS), source_movies, "src_mid")
    if "num" in source_movies.columns:
        segments_with_limit = join_dimension(
            segments,
            source_movies.groupBy("src_mid").agg(F.max("num").alias("num")),
            ["src_mid"],
        )
        segments = segments_with_limit.withColumns(
            {name: F.slice(name, 1, F.col("num")) for name in ("mids", "billionths")}
        )
    return vectors.segments_to_edges(segments)


def write_recommender(
    store: Store, update: Update, params: Hyperparameters, iterations: int, seed: int
) -> None:
    """Retrain and overwrite the model, the user recommendations, and the similar-movie lists."""
    model = write_model(update, store.read(tables.RATINGS), params, iterations, seed)
    write_movie_lists(update, model.movies)
    write_user_lists(update, model)


def refresh_recommender(
    store: Store,
    params: Hyperparameters = Hyperparameters(),
    iterations: int = als.ITERATIONS,
    seed: int = 0,
) -> None:
    """Train on all stored ratings and commit the model together with its recommendation lists."""
    with store.update() as update:
        write_recommender(store, update, params, iterations, seed)


def refresh_user_lists(store: Store, k: int = vectors.USER_LIST_LENGTH) -> None:
    """Overwrite every user's top-k recommendations using the deployed model."""
    with store.update() as update:
        write_user_lists(update, read_deployed_model(store), k)


def refresh_neighbors(
    store: Store, threshold: float = vectors.SIMILARITY_THRESHOLD
) -> None:
    """Overwrite the neighbor table with all deployed movie vector pairs whose cosine similarity exceeds ``threshold``."""
    with store.update() as update:
        update.replace(
            tables.MOVIE_NEIGHBORS,
            checkpoint(
                vectors.find_similar_pairs(
                    read_deployed_movie_vectors(store), threshold
                )
            ),
        )


def pack_neighbor_lists(store: Store) -> None:
    """Store the neighbor table as one document per movie, with neighbors sorted by descending score."""
    with store.update() as update:
        neighbor_lists = pack_lists(
            store.read(tables.MOVIE_NEIGHBORS), "src_mid", [-F.col("score"), "mid"]
        )
        update.replace(tables.NEIGHBOR_LISTS, neighbor_lists)


def split_ratings(
    store: Store, test_fraction: float = evaluation.TEST_SHARE, seed: int = 0
) -> None:
    """Split the ratings with finite scores into the training and test tables."""
    valid_ratings = ratings.filter_finite_scores(store.read(tables.RATINGS))
    is_test = evaluation.is_test_pair(seed, test_fraction)
    with store.update() as update:
        update.replace(tables.TRAINING_RATINGS, valid_ratings.filter(~is_test))
        update.replace(tables.TEST_RATINGS, valid_ratings.filter(is_test))


def tune_model(
    store: Store,
    param_grid: Sequence[Hyperparameters] = evaluation.TUNING_GRID,
    iterations: int = als.ITERATIONS,
    seed: int = 0,
) -> Row:
    """Run a grid search on one hold-out split, persist each candidate's error, and return the best row."""
    valid_ratings = ratings.filter_finite_scores(store.read(tables.RATINGS))
    is_test = evaluation.is_test_pair(seed)
    with store.update() as update:
        results = evaluation.compare_settings(
            valid_ratings.filter(~is_test),
            valid_ratings.filter(is_test),
            param_grid,
            iterations,
            seed,
        )
        update.replace(tables.TUNING_RESULTS, results)
    return store.read(tables.TUNING_RESULTS).filter("is_best").first()


def fold_in_users(store: Store, events: DataFrame) -> DataFrame:
    """Refit vectors for the users in ``events`` against the deployed movie vectors, then persist and return them."""
    events = ratings.filter_finite_scores(ratings.messages_to_events(events))
    history = semi_join(
        ratings.filter_finite_scores(store.read(tables.RATINGS)), events, "uid"
    )
    current_ratings = ratings.merge_scores(history, events)
    user_vectors = als.fold_in(
        current_ratings,
        read_deployed_movie_vectors(store),
        read_deployed_hyperparameters(store),
    )
    with store.update() as update:
        update.replace(tables.FRESH_USER_FACTORS, user_vectors)
    return user_vectors


def warm_start(store: Store, iterations: int = als.ITERATIONS) -> None:
    """Continue training from the deployed movie vectors up to ``iterations`` in total, recording the loss per iteration.

    Each iteration is committed with its vectors, so an interrupted run resumes after the last completed one.
    Deploying a model resets the iteration count.
    """
    deployed_vectors = read_deployed_movie_vectors(store)
    params = read_deployed_hyperparameters(store)
    completed_iterations = store.note(WARM_ITERATIONS, 0)
    if completed_iterations >= iterations:
        return
    valid_ratings = als.filter_ratings_with_movie_vectors(
        ratings.filter_finite_scores(store.read(tables.RATINGS)), deployed_vectors
    )
    matrix = als.RatingMatrix(valid_ratings, params.factors, "double")
    previous_checkpoints = CheckpointManager()
    current_checkpoints = CheckpointManager()
    movie_vectors = previous_checkpoints.add(
        matrix.given_movies(
            store.read(WARM_MOVIES) if completed_iterations else deployed_vectors
        )
    )
    for iteration in range(completed_iterations + 1, iterations + 1):
        model = matrix.iterate(movie_vectors, [params], kept=current_checkpoints)
        previous_checkpoints.discard()
        movie_vectors, previous_checkpoints, current_checkpoints = (
            model.movies,
            current_checkpoints,
            previous_checkpoints,
        )
        metrics = matrix.fit_quality(model, params.reg).withColumn(
            "iteration", F.lit(iteration)
        )
        with store.update() as update:
            update.replace(WARM_USERS, model.users)
            update.replace(WARM_MOVIES, model.movies)
            write_metrics = update.replace if iteration == 1 else update.append
            write_metrics(tables.TRAINING_PROGRESS, metrics)
            update.note(WARM_ITERATIONS, iteration)
