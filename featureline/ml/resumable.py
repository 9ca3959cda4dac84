"""Resumable training that writes a checkpoint after every epoch."""

import json
from dataclasses import dataclass, replace

import numpy as np

from featureline.ml.network import Model
from featureline.ml.training import Trainee, Trainer
from featureline.sources.files import Folder

_MOMENTS = ("first_moment", "second_moment")


@dataclass(frozen=True)
class StepMetrics:
    """Loss and gradient L2 norm before an epoch's optimizer step, and the loss after it."""

    epoch: int
    loss_before: float
    gradient_norm: float
    loss_after: float


def train_with_checkpoints(
    trainer: Trainer, initial_state: Trainee, epochs: int, folder: Folder
) -> tuple[Model, list[StepMetrics]]:
    """Train to a total of `epochs` and return the final model and metrics for all steps, including restored ones.

    If `folder` contains checkpoints, training resumes from the latest one and `initial_state.model` is ignored.
    """
    state, history = initial_state, []
    while state.epoch < epochs:
        filename = f"epoch-{state.epoch + 1:05d}.json"
        if folder.exists(filename):
            checkpoint = json.loads(folder.read_text(filename))
            state = _restore_from_checkpoint(state, checkpoint)
        else:
            (result,) = trainer.measure([state])
            state = state.stepped(result.gradient)
            checkpoint = {
                "loss": result.loss,
                "gradient_norm": float(np.linalg.norm(result.gradient)),
                **_to_checkpoint(state),
            }
            folder.publish_text(filename, json.dumps(checkpoint))
        history.append((checkpoint["loss"], checkpoint["gradient_norm"]))

    (final_result,) = trainer.measure([state])
    losses_after = [loss for loss, _ in history[1:]] + [final_result.loss]
    steps = [
        StepMetrics(initial_state.epoch + n, *metrics, loss_after)
        for n, (metrics, loss_after) in enumerate(zip(history, losses_after), 1)
    ]
    return state.model, steps


def _to_checkpoint(state: Trainee) -> dict:
    moments = {name: getattr(state, name).tolist() for name in _MOMENTS}
    return {"epoch": state.epoch, "model": state.model.as_plain(), **moments}


def _restore_from_checkpoint(state: Trainee, checkpoint: dict) -> Trainee:
    moments = {name: np.array(checkpoint[name]) for name in _MOMENTS}
    return replace(
        state,
        epoch=checkpoint["epoch"],
        model=Model.from_plain(checkpoint["model"]),
        **moments,
    )
