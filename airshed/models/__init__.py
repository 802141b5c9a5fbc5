"""Models trained on Silver data. Feature engineering, training and scoring all run on the cluster."""
