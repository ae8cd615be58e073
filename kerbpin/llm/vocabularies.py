"""Helpers for locating tokenizer files and configuring the tokenizers library in Spark tasks."""

import os
from pathlib import Path


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``TOKENIZER_DIR``.

    Only the driver reads the file; executors receive it by broadcast.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(folder) / name


def use_one_thread() -> None:
    """Disable parallelism in the tokenizers library, since Spark allocates one core per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
