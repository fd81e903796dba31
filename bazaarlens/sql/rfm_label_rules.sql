SELECT cluster, segment FROM labels
