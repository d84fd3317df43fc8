"""Import, validate and query recurring exports of a tabletop-game catalog on Apache Spark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
