"""Next-category models on Spark ML: training, model selection and verified persistence."""
