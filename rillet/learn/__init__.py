"""Model helpers: k-means refinement, metrics, stored models, cached pipeline fits."""
