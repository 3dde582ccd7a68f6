"""Warehouse test doubles that inject failures during and after publishing."""

from civicspark.sinks.warehouse import Warehouse


class SimulatedFailure(Exception):
    pass


class FailOnWriteWarehouse(Warehouse):
    """Simulates a partial write by failing on ``table`` and staging the release's other tables normally."""

    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.folder)
        self.table = table

    def stage(self, change, stored):
        if change.table == self.table:
            raise SimulatedFailure
        return super().stage(change, stored)


class FailAfterPublishWarehouse(Warehouse):
    """Publishes a release, then fails before the job can record the commit."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.folder)

    def publish(self, changes, marks=None):
        super().publish(changes, marks)
        raise SimulatedFailure
