"""Linear regression, k-nearest neighbours (KNN) and gradient boosting models that predict calories burned."""
