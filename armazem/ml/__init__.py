"""Features and models built from sales data. Training and scoring both run as Spark jobs."""

# Sales on or after this date are held out to evaluate the predictive models and are never used to train them.
HOLDOUT_START = "2025-10-01"
