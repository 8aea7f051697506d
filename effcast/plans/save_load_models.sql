SELECT * FROM linear_models
