"""cardlens: card-payment segmentation, look-alike search and augmentation on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation. Jobs that read a
folder of tables take the folder as an argument; nothing here names a fixed
data location.
"""

__all__ = ["session", "schemas"]
