SELECT cluster, n_users, mean_recency, mean_frequency, mean_monetary FROM cmeans
