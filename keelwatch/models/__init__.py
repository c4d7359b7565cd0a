"""Models trained on the archive. Each has a ``train`` step that saves the model to a path and a
``score`` step that needs only the saved model, so later runs can score without retraining.
"""

from datetime import datetime

# Default train/test cutoff: models train on data before this timestamp and are tested on the rest.
TEST_FROM = datetime(2021, 12, 22)
